-- median_resolution_by_agent_group: reference query over the views of ticket_warehouse.sql.
SELECT agent_group_name, quantile_cont(resolution_minutes, 0.5) AS median_resolution_minutes
  FROM named 
  GROUP BY agent_group_name
  ORDER BY median_resolution_minutes ASC NULLS LAST, agent_group_name
