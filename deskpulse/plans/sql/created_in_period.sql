-- created_in_period: reference query over the views of ticket_warehouse.sql.
SELECT TIMESTAMP '2025-03-01 00:00:00' AS period_start, TIMESTAMP '2025-04-01 00:00:00' AS period_end, count_if(created_time >= TIMESTAMP '2025-03-01 00:00:00' AND created_time < TIMESTAMP '2025-04-01 00:00:00') AS tickets
  FROM fact
