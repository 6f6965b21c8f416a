-- backlog_by_topic: reference query over the views of ticket_warehouse.sql.
SELECT topic_name, count(*) AS backlog_tickets FROM named WHERE backlog_flag GROUP BY topic_name ORDER BY backlog_tickets DESC, topic_name
