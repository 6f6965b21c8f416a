-- coordinate_range_check: reference query over the views of ticket_warehouse.sql.
SELECT 'latitude' AS column_name, count_if(NOT (latitude BETWEEN -90 AND 90)) AS violations
  FROM fact
  UNION ALL SELECT 'longitude', count_if(NOT (longitude BETWEEN -180 AND 180))
  FROM fact
