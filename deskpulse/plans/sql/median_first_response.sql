-- median_first_response: reference query over the views of ticket_warehouse.sql.
SELECT quantile_cont(first_response_minutes, 0.5) AS median_first_response_minutes FROM fact
