-- volume_by_month: reference query over the views of ticket_warehouse.sql.
SELECT CAST(date_trunc('month', CAST(created_time AS DATE)) AS TIMESTAMP) AS month_start, count(*) AS tickets FROM fact GROUP BY 1 ORDER BY 1
