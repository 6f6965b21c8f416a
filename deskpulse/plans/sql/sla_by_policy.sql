-- sla_by_policy: reference query over the views of ticket_warehouse.sql.
SELECT n.ticket_id, n.priority_name, n.first_response_minutes <= t.response_target_minutes AS response_met, n.resolution_minutes <= t.resolution_target_minutes AS resolution_met
  FROM named n
  LEFT JOIN sla_targets t ON t.priority_name = n.priority_name
