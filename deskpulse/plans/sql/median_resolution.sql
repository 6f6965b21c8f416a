-- median_resolution: reference query over the views of ticket_warehouse.sql.
SELECT quantile_cont(resolution_minutes, 0.5) AS median_resolution_minutes FROM fact
