-- volume_by_agent_group: reference query over the views of ticket_warehouse.sql.
SELECT agent_group_name, count(*) AS tickets FROM named  GROUP BY agent_group_name ORDER BY tickets DESC, agent_group_name
