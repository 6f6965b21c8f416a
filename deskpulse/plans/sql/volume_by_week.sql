-- volume_by_week: reference query over the views of ticket_warehouse.sql.
SELECT CAST(date_trunc('week', CAST(created_time AS DATE)) AS TIMESTAMP) AS week_start, count(*) AS tickets FROM fact GROUP BY 1 ORDER BY 1
