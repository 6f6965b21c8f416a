-- sla_compliance_eligible: reference query over the views of ticket_warehouse.sql.
SELECT sla, count_if(eligible) AS eligible, count_if(eligible AND ok) AS met, CASE WHEN count_if(eligible) > 0 THEN CAST((20000 * CAST(count_if(eligible AND ok) AS HUGEINT) + count_if(eligible)) // (2 * CAST(count_if(eligible) AS HUGEINT)) AS DOUBLE) / 100 END AS compliance_pct
  FROM (SELECT n.agent_group_name, 'response' AS sla, t.response_target_minutes IS NOT NULL AND n.first_response_minutes IS NOT NULL AS eligible, n.first_response_minutes <= t.response_target_minutes AS ok
  FROM named n
  LEFT JOIN sla_targets t ON t.priority_name = n.priority_name
  UNION ALL SELECT n.agent_group_name, 'resolution', t.resolution_target_minutes IS NOT NULL AND n.resolution_minutes IS NOT NULL AND n.status_name IN ('Resolved', 'Closed'), n.resolution_minutes <= t.resolution_target_minutes
  FROM named n
  LEFT JOIN sla_targets t ON t.priority_name = n.priority_name)
  GROUP BY sla
  ORDER BY sla DESC
