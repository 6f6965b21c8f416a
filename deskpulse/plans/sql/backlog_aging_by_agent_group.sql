-- backlog_aging_by_agent_group: reference query over the views of ticket_warehouse.sql.
SELECT agent_group_name, CASE WHEN date_diff('day', CAST(created_time AS DATE), DATE '2025-06-30') <= 2 THEN '0-2' WHEN date_diff('day', CAST(created_time AS DATE), DATE '2025-06-30') <= 7 THEN '3-7' WHEN date_diff('day', CAST(created_time AS DATE), DATE '2025-06-30') <= 14 THEN '8-14' WHEN date_diff('day', CAST(created_time AS DATE), DATE '2025-06-30') <= 30 THEN '15-30' ELSE 'over 30' END AS age_bucket, count(*) AS backlog_tickets
  FROM named
  WHERE backlog_flag AND CAST(created_time AS DATE) <= DATE '2025-06-30'
  GROUP BY 1, 2
  ORDER BY 1, 2
