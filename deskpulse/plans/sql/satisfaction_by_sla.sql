-- satisfaction_by_sla: reference query over the views of ticket_warehouse.sql.
SELECT response_sla_flag_bool AS response_met, resolution_sla_flag_bool AS resolution_met, count(*) AS tickets, CASE WHEN count(satisfaction_score) > 0 THEN CAST((20000 * CAST(count_if(satisfaction_score = 3) AS HUGEINT) + count(satisfaction_score)) // (2 * CAST(count(satisfaction_score) AS HUGEINT)) AS DOUBLE) / 100 END AS satisfaction_rate_pct
  FROM fact
  GROUP BY 1, 2
  ORDER BY 1, 2
