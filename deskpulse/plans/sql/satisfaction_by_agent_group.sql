-- satisfaction_by_agent_group: reference query over the views of ticket_warehouse.sql.
SELECT agent_group_name, CASE WHEN count(satisfaction_score) > 0 THEN CAST((20000 * CAST(count_if(satisfaction_score = 3) AS HUGEINT) + count(satisfaction_score)) // (2 * CAST(count(satisfaction_score) AS HUGEINT)) AS DOUBLE) / 100 END AS satisfaction_rate_pct
  FROM named 
  GROUP BY agent_group_name
  ORDER BY satisfaction_rate_pct ASC NULLS LAST, agent_group_name
