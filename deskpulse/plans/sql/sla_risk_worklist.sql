-- sla_risk_worklist: reference query over the views of ticket_warehouse.sql.
SELECT ticket_id, agent_group_name, priority_name, expected_sla_resolution AS deadline,
  (epoch_us(expected_sla_resolution) - epoch_us(TIMESTAMP '2025-06-30')) / 60000000.0 AS minutes_left,
  TIMESTAMP '2025-06-30' > expected_sla_resolution AS overdue,
  row_number() OVER (PARTITION BY agent_group_name ORDER BY expected_sla_resolution ASC NULLS LAST, ticket_id) AS queue_position
FROM named WHERE backlog_flag AND created_time <= TIMESTAMP '2025-06-30'
