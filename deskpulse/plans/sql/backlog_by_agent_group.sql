-- backlog_by_agent_group: reference query over the views of ticket_warehouse.sql.
SELECT agent_group_name, count(*) AS backlog_tickets FROM named WHERE backlog_flag GROUP BY agent_group_name ORDER BY backlog_tickets DESC, agent_group_name
