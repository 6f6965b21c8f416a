-- fact_row_count: reference query over the views of ticket_warehouse.sql.
SELECT count(*) AS fact_ticket_rows, count(*) AS total_tickets FROM fact
