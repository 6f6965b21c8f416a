-- volume_by_source: reference query over the views of ticket_warehouse.sql.
SELECT source, count(*) AS tickets FROM fact GROUP BY source ORDER BY tickets DESC, source ASC NULLS LAST
