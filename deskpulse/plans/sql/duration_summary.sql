-- duration_summary: reference query over the views of ticket_warehouse.sql.
SELECT 'first_response_minutes' AS column_name, count(first_response_minutes) AS count, avg(first_response_minutes) AS mean, stddev_samp(first_response_minutes) AS std, min(first_response_minutes) AS min, quantile_cont(first_response_minutes, 0.25) AS p25, quantile_cont(first_response_minutes, 0.5) AS p50, quantile_cont(first_response_minutes, 0.75) AS p75, max(first_response_minutes) AS max
  FROM clean
  UNION ALL SELECT 'resolution_minutes' AS column_name, count(resolution_minutes) AS count, avg(resolution_minutes) AS mean, stddev_samp(resolution_minutes) AS std, min(resolution_minutes) AS min, quantile_cont(resolution_minutes, 0.25) AS p25, quantile_cont(resolution_minutes, 0.5) AS p50, quantile_cont(resolution_minutes, 0.75) AS p75, max(resolution_minutes) AS max
  FROM clean
