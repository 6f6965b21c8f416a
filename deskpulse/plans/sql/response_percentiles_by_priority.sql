-- response_percentiles_by_priority: reference query over the views of ticket_warehouse.sql.
SELECT priority_name, quantile_cont(first_response_minutes, 0.5) AS median_first_response_minutes, quantile_cont(first_response_minutes, 0.9) AS p90_first_response_minutes
  FROM named 
  GROUP BY priority_name
  ORDER BY median_first_response_minutes ASC NULLS LAST, priority_name
