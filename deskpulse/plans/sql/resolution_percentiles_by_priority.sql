-- resolution_percentiles_by_priority: reference query over the views of ticket_warehouse.sql.
SELECT priority_name, quantile_cont(resolution_minutes, 0.5) AS median_resolution_minutes, quantile_cont(resolution_minutes, 0.9) AS p90_resolution_minutes
  FROM named 
  GROUP BY priority_name
  ORDER BY median_resolution_minutes ASC NULLS LAST, priority_name
