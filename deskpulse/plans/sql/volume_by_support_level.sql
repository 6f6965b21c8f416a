-- volume_by_support_level: reference query over the views of ticket_warehouse.sql.
SELECT support_level_name, count(*) AS tickets FROM named  GROUP BY support_level_name ORDER BY tickets DESC, support_level_name
