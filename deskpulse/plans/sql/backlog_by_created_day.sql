-- backlog_by_created_day: reference query over the views of ticket_warehouse.sql.
SELECT CAST(created_time AS DATE) AS created_date, count(*) AS backlog_tickets FROM fact WHERE backlog_flag GROUP BY 1 ORDER BY 1
