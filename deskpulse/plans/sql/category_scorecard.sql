-- category_scorecard: reference query over the views of ticket_warehouse.sql.
SELECT topic_name, count(*) AS tickets, quantile_cont(resolution_minutes, 0.5) AS median_resolution_minutes, CASE WHEN count(response_sla_flag_bool) > 0 THEN CAST((20000 * CAST(count_if(response_sla_flag_bool) AS HUGEINT) + count(response_sla_flag_bool)) // (2 * CAST(count(response_sla_flag_bool) AS HUGEINT)) AS DOUBLE) / 100 END AS response_sla_compliance_pct, CASE WHEN count(resolution_sla_flag_bool) > 0 THEN CAST((20000 * CAST(count_if(resolution_sla_flag_bool) AS HUGEINT) + count(resolution_sla_flag_bool)) // (2 * CAST(count(resolution_sla_flag_bool) AS HUGEINT)) AS DOUBLE) / 100 END AS resolution_sla_compliance_pct
  FROM named 
  GROUP BY topic_name
  ORDER BY tickets DESC, topic_name
