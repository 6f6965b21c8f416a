-- kpi_reconciliation: reference query over the views of ticket_warehouse.sql.
WITH s AS (SELECT CAST(count(*) AS DOUBLE) AS total_tickets, count_if(response_sla_flag_bool) * 100.0 / count(*) AS response_sla_pct, count_if(resolution_sla_flag_bool) * 100.0 / count(*) AS resolution_sla_pct, quantile_cont(resolution_minutes, 0.5) AS median_resolution_minutes, count_if(satisfaction_score = 3) * 100.0 / count(*) AS satisfied_pct
  FROM clean), w AS (SELECT CAST(count(*) AS DOUBLE) AS total_tickets, count_if(response_sla_flag_bool) * 100.0 / count(response_sla_flag_bool) AS response_sla_pct, count_if(resolution_sla_flag_bool) * 100.0 / count(resolution_sla_flag_bool) AS resolution_sla_pct, quantile_cont(resolution_minutes, 0.5) AS median_resolution_minutes, count_if(satisfaction_score = 3) * 100.0 / count(satisfaction_score) AS satisfied_pct
  FROM fact), u AS (SELECT 'total_tickets' AS metric, s.total_tickets AS a, w.total_tickets AS b
  FROM s, w
  UNION ALL SELECT 'response_sla_pct', s.response_sla_pct, w.response_sla_pct
  FROM s, w
  UNION ALL SELECT 'resolution_sla_pct', s.resolution_sla_pct, w.resolution_sla_pct
  FROM s, w
  UNION ALL SELECT 'median_resolution_minutes', s.median_resolution_minutes, w.median_resolution_minutes
  FROM s, w
  UNION ALL SELECT 'satisfied_pct', s.satisfied_pct, w.satisfied_pct
  FROM s, w) SELECT metric, a AS source_value, b AS warehouse_value, abs(a - b) AS abs_diff, coalesce(CASE metric WHEN 'total_tickets' THEN abs(a - b) = 0 WHEN 'median_resolution_minutes' THEN abs(a - b) < 1e-6 ELSE abs(a - b) < 1e-9 END, false) AS passed
  FROM u
