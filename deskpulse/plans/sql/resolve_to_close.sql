-- resolve_to_close: reference query over the views of ticket_warehouse.sql.
SELECT priority_name, count(*) AS tickets, quantile_cont((epoch_us(close_time) - epoch_us(resolution_time)) / 60000000.0, 0.5) AS median_minutes, quantile_cont((epoch_us(close_time) - epoch_us(resolution_time)) / 60000000.0, 0.9) AS p90_minutes
  FROM named
  WHERE status_name = 'Closed' AND resolution_time IS NOT NULL AND close_time IS NOT NULL
  GROUP BY 1
  ORDER BY 1
