-- backlog_history: reference query over the views of ticket_warehouse.sql.
WITH ev AS (SELECT CAST(created_time AS DATE) AS d, 1 AS o, 0 AS r
  FROM named
  UNION ALL SELECT CAST(resolution_time AS DATE), 0, 1
  FROM named
  WHERE status_name IN ('Resolved', 'Closed') AND resolution_time IS NOT NULL), daily AS (SELECT d, sum(o) AS o, sum(r) AS r
  FROM ev
  GROUP BY d), cal AS (SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS day
  FROM daily), hist AS (SELECT day, CAST(coalesce(o, 0) AS BIGINT) AS opened, CAST(coalesce(r, 0) AS BIGINT) AS resolved, CAST(sum(coalesce(o, 0) - coalesce(r, 0)) OVER (ORDER BY day) AS BIGINT) AS backlog
  FROM cal
  LEFT JOIN daily ON daily.d = cal.day) SELECT *
  FROM hist
  WHERE day >= (SELECT min(CAST(created_time AS DATE))
  FROM named)
  ORDER BY day
