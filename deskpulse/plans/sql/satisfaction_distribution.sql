-- satisfaction_distribution: reference query over the views of ticket_warehouse.sql.
SELECT satisfaction_score, tickets, CASE WHEN total > 0 THEN CAST((20000 * CAST(tickets AS HUGEINT) + total) // (2 * CAST(total AS HUGEINT)) AS DOUBLE) / 100 END AS pct
  FROM (SELECT satisfaction_score, count(*) AS tickets, sum(count(*)) OVER () AS total
  FROM fact
  GROUP BY satisfaction_score)
  ORDER BY satisfaction_score DESC NULLS FIRST
