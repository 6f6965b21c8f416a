-- open_by_missing_resolution: reference query over the views of ticket_warehouse.sql.
SELECT ticket_id, resolution_time IS NULL AS is_open, backlog_flag, (resolution_time IS NULL) <> backlog_flag AS disagrees FROM fact
