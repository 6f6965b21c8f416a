-- backlog_by_priority: reference query over the views of ticket_warehouse.sql.
SELECT priority_name, count(*) AS backlog_tickets FROM named WHERE backlog_flag GROUP BY priority_name ORDER BY backlog_tickets DESC, priority_name
