-- sla_deadline_policy_audit: reference query over the views of ticket_warehouse.sql.
SELECT n.priority_name, count(*) AS tickets, count_if(n.expected_sla_first_response IS NOT NULL AND n.expected_sla_first_response <> n.created_time + t.response_target_minutes * INTERVAL 1 MINUTE) AS response_deadline_mismatches, count_if(n.expected_sla_resolution IS NOT NULL AND n.expected_sla_resolution <> n.created_time + t.resolution_target_minutes * INTERVAL 1 MINUTE) AS resolution_deadline_mismatches
  FROM named n
  JOIN sla_targets t ON t.priority_name = n.priority_name
  GROUP BY 1
  ORDER BY 1
