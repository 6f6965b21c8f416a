-- created_vs_resolved: reference query over the views of ticket_warehouse.sql.
SELECT period AS month_start, CAST(sum(o) AS BIGINT) AS created, CAST(sum(r) AS BIGINT) AS resolved
  FROM (SELECT CAST(date_trunc('month', CAST(created_time AS DATE)) AS TIMESTAMP) AS period, 1 AS o, 0 AS r
  FROM named
  UNION ALL SELECT CAST(date_trunc('month', CAST(resolution_time AS DATE)) AS TIMESTAMP), 0, 1
  FROM named
  WHERE status_name IN ('Resolved', 'Closed') AND resolution_time IS NOT NULL)
  GROUP BY period
  ORDER BY period
