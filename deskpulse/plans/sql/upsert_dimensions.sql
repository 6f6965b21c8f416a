-- upsert_dimensions: reference query over the views of ticket_warehouse.sql.
SELECT dimension, member_id, member_name FROM members
