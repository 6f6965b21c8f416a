-- duration_in_hours: reference query over the views of ticket_warehouse.sql.
SELECT priority_name, quantile_cont(first_response_minutes, 0.5) / 60 AS median_first_response_hours, quantile_cont(resolution_minutes, 0.5) / 60 AS median_resolution_hours, quantile_cont(resolution_minutes, 0.5) / 1440 AS median_resolution_days
  FROM named 
  GROUP BY priority_name
  ORDER BY priority_name
