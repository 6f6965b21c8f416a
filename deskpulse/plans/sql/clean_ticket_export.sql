-- clean_ticket_export: reference query over the views of ticket_warehouse.sql.
SELECT * FROM clean
