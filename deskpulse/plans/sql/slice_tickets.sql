-- slice_tickets: reference query over the views of ticket_warehouse.sql.
SELECT ticket_id, priority_name, source, created_time FROM named WHERE priority_name IN ('Critical', 'High') AND source IN ('Email')
