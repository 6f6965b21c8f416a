-- ticket_quality_gate: reference query over the views of ticket_warehouse.sql.
SELECT check_name, column_name, violations, violations = 0 AS passed
  FROM (SELECT 'missing_timestamp' AS check_name, 'created_time' AS column_name, CAST(count_if(created_time IS NULL) AS BIGINT) AS violations
  FROM clean
  UNION ALL SELECT 'missing_timestamp' AS check_name, 'expected_sla_to_resolve' AS column_name, CAST(count_if(expected_sla_to_resolve IS NULL) AS BIGINT) AS violations
  FROM clean
  UNION ALL SELECT 'missing_timestamp' AS check_name, 'expected_sla_to_first_response' AS column_name, CAST(count_if(expected_sla_to_first_response IS NULL) AS BIGINT) AS violations
  FROM clean
  UNION ALL SELECT 'missing_timestamp' AS check_name, 'first_response_time' AS column_name, CAST(count_if(first_response_time IS NULL) AS BIGINT) AS violations
  FROM clean
  UNION ALL SELECT 'missing_timestamp' AS check_name, 'resolution_time' AS column_name, CAST(count_if(resolution_time IS NULL) AS BIGINT) AS violations
  FROM clean
  UNION ALL SELECT 'missing_timestamp' AS check_name, 'close_time' AS column_name, CAST(count_if(close_time IS NULL) AS BIGINT) AS violations
  FROM clean
  UNION ALL SELECT 'unmapped_survey' AS check_name, 'satisfaction_score' AS column_name, CAST(count_if(satisfaction_score IS NULL) AS BIGINT) AS violations
  FROM clean
  UNION ALL SELECT 'duplicate_id' AS check_name, 'ticket_id' AS column_name, CAST(count(*) - count(DISTINCT coalesce(ticket_id, chr(0) || 'null')) AS BIGINT) AS violations
  FROM clean
  UNION ALL SELECT 'negative_duration' AS check_name, 'first_response_minutes' AS column_name, CAST(count_if(first_response_minutes < 0) AS BIGINT) AS violations
  FROM clean
  UNION ALL SELECT 'negative_duration' AS check_name, 'resolution_minutes' AS column_name, CAST(count_if(resolution_minutes < 0) AS BIGINT) AS violations
  FROM clean
  UNION ALL SELECT 'chronology' AS check_name, 'first_response_time' AS column_name, CAST(count_if(first_response_time < created_time) AS BIGINT) AS violations
  FROM clean
  UNION ALL SELECT 'chronology' AS check_name, 'resolution_time' AS column_name, CAST(count_if(resolution_time < first_response_time) AS BIGINT) AS violations
  FROM clean
  UNION ALL SELECT 'chronology' AS check_name, 'close_time' AS column_name, CAST(count_if(close_time < resolution_time) AS BIGINT) AS violations
  FROM clean
  UNION ALL SELECT 'sla_mismatch' AS check_name, 'response' AS column_name, CAST(count_if(response_sla_met_recalc <> response_sla_flag_bool) AS BIGINT) AS violations
  FROM clean
  UNION ALL SELECT 'sla_mismatch' AS check_name, 'resolution' AS column_name, CAST(count_if(resolution_sla_met_recalc <> resolution_sla_flag_bool) AS BIGINT) AS violations
  FROM clean)
