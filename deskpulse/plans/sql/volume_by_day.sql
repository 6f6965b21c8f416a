-- volume_by_day: reference query over the views of ticket_warehouse.sql.
SELECT CAST(created_time AS DATE) AS created_date, count(*) AS tickets FROM fact GROUP BY 1 ORDER BY 1
