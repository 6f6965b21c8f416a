-- created_range: reference query over the views of ticket_warehouse.sql.
SELECT min(created_time) AS min_created_time, max(created_time) AS max_created_time FROM fact
