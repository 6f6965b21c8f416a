-- backlog_count: reference query over the views of ticket_warehouse.sql.
SELECT count_if(backlog_flag) AS backlog_tickets FROM fact
