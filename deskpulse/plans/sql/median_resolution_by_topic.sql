-- median_resolution_by_topic: reference query over the views of ticket_warehouse.sql.
SELECT topic_name, quantile_cont(resolution_minutes, 0.5) AS median_resolution_minutes
  FROM named 
  GROUP BY topic_name
  ORDER BY median_resolution_minutes ASC NULLS LAST, topic_name
