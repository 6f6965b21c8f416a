-- volume_by_priority: reference query over the views of ticket_warehouse.sql.
SELECT priority_name, count(*) AS tickets FROM named  GROUP BY priority_name ORDER BY tickets DESC, priority_name
