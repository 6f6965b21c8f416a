-- gate_violation_worklist: reference query over the views of ticket_warehouse.sql.
WITH pairs AS (SELECT c, r FROM (SELECT *, row_number() OVER () AS n FROM clean) c POSITIONAL JOIN ticket_export r),
found AS (
  SELECT c.ticket_id, 'missing_timestamp' AS check_name, 'created_time' AS column_name, CAST(r.created_time AS VARCHAR) AS value FROM pairs WHERE c.created_time IS NULL
  UNION ALL SELECT c.ticket_id, 'missing_timestamp' AS check_name, 'expected_sla_to_resolve' AS column_name, CAST(r.expected_sla_to_resolve AS VARCHAR) AS value FROM pairs WHERE c.expected_sla_to_resolve IS NULL
  UNION ALL SELECT c.ticket_id, 'missing_timestamp' AS check_name, 'expected_sla_to_first_response' AS column_name, CAST(r.expected_sla_to_first_response AS VARCHAR) AS value FROM pairs WHERE c.expected_sla_to_first_response IS NULL
  UNION ALL SELECT c.ticket_id, 'missing_timestamp' AS check_name, 'first_response_time' AS column_name, CAST(r.first_response_time AS VARCHAR) AS value FROM pairs WHERE c.first_response_time IS NULL
  UNION ALL SELECT c.ticket_id, 'missing_timestamp' AS check_name, 'resolution_time' AS column_name, CAST(r.resolution_time AS VARCHAR) AS value FROM pairs WHERE c.resolution_time IS NULL
  UNION ALL SELECT c.ticket_id, 'missing_timestamp' AS check_name, 'close_time' AS column_name, CAST(r.close_time AS VARCHAR) AS value FROM pairs WHERE c.close_time IS NULL
  UNION ALL SELECT c.ticket_id, 'unmapped_survey' AS check_name, 'satisfaction_score' AS column_name, CAST(r.survey_results AS VARCHAR) AS value FROM pairs WHERE c.satisfaction_score IS NULL
  UNION ALL SELECT c.ticket_id, 'negative_duration' AS check_name, 'first_response_minutes' AS column_name, CAST(NULL AS VARCHAR) AS value FROM pairs WHERE c.first_response_minutes < 0
  UNION ALL SELECT c.ticket_id, 'negative_duration' AS check_name, 'resolution_minutes' AS column_name, CAST(NULL AS VARCHAR) AS value FROM pairs WHERE c.resolution_minutes < 0
  UNION ALL SELECT c.ticket_id, 'chronology' AS check_name, 'first_response_time' AS column_name, CAST(NULL AS VARCHAR) AS value FROM pairs WHERE c.first_response_time < c.created_time
  UNION ALL SELECT c.ticket_id, 'chronology' AS check_name, 'resolution_time' AS column_name, CAST(NULL AS VARCHAR) AS value FROM pairs WHERE c.resolution_time < c.first_response_time
  UNION ALL SELECT c.ticket_id, 'chronology' AS check_name, 'close_time' AS column_name, CAST(NULL AS VARCHAR) AS value FROM pairs WHERE c.close_time < c.resolution_time
  UNION ALL SELECT c.ticket_id, 'sla_mismatch' AS check_name, 'response' AS column_name, CAST(r.sla_for_first_response AS VARCHAR) AS value FROM pairs WHERE c.response_sla_met_recalc <> c.response_sla_flag_bool
  UNION ALL SELECT c.ticket_id, 'sla_mismatch' AS check_name, 'resolution' AS column_name, CAST(r.sla_for_resolution AS VARCHAR) AS value FROM pairs WHERE c.resolution_sla_met_recalc <> c.resolution_sla_flag_bool
)
SELECT ticket_id, check_name, column_name, value, count(*) AS violations FROM found GROUP BY ALL
UNION ALL SELECT ticket_id, 'duplicate_id', 'ticket_id', NULL, count(*) - 1 FROM clean GROUP BY ticket_id HAVING count(*) > 1
