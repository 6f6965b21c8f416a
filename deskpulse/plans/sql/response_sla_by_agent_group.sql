-- response_sla_by_agent_group: reference query over the views of ticket_warehouse.sql.
SELECT agent_group_name, CASE WHEN count(response_sla_flag_bool) > 0 THEN CAST((20000 * CAST(count_if(response_sla_flag_bool) AS HUGEINT) + count(response_sla_flag_bool)) // (2 * CAST(count(response_sla_flag_bool) AS HUGEINT)) AS DOUBLE) / 100 END AS response_sla_compliance_pct
  FROM named 
  GROUP BY agent_group_name
  ORDER BY response_sla_compliance_pct ASC NULLS LAST, agent_group_name
