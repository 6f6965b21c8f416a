-- sla_breaches_by_group: reference query over the views of ticket_warehouse.sql.
SELECT agent_group_name, sla, count(*) AS eligible, count_if(NOT ok) AS breaches, CASE WHEN count(*) > 0 THEN CAST((20000 * CAST(count_if(NOT ok) AS HUGEINT) + count(*)) // (2 * CAST(count(*) AS HUGEINT)) AS DOUBLE) / 100 END AS breach_rate_pct
  FROM (SELECT n.agent_group_name, 'response' AS sla, t.response_target_minutes IS NOT NULL AND n.first_response_minutes IS NOT NULL AS eligible, n.first_response_minutes <= t.response_target_minutes AS ok
  FROM named n
  LEFT JOIN sla_targets t ON t.priority_name = n.priority_name
  UNION ALL SELECT n.agent_group_name, 'resolution', t.resolution_target_minutes IS NOT NULL AND n.resolution_minutes IS NOT NULL AND n.status_name IN ('Resolved', 'Closed'), n.resolution_minutes <= t.resolution_target_minutes
  FROM named n
  LEFT JOIN sla_targets t ON t.priority_name = n.priority_name)
  WHERE eligible
  GROUP BY 1, 2
  ORDER BY breaches DESC, agent_group_name, sla
