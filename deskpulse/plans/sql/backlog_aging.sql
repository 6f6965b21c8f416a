-- backlog_aging: reference query over the views of ticket_warehouse.sql.
SELECT CAST(b.bucket_order AS INTEGER) AS bucket_order, b.age_bucket, count(t.bucket) AS backlog_tickets
  FROM (VALUES (1, '0-2'), (2, '3-7'), (3, '8-14'), (4, '15-30'), (5, 'over 30')) b(bucket_order, age_bucket)
  LEFT JOIN (SELECT CASE WHEN date_diff('day', CAST(created_time AS DATE), DATE '2025-06-30') <= 2 THEN '0-2' WHEN date_diff('day', CAST(created_time AS DATE), DATE '2025-06-30') <= 7 THEN '3-7' WHEN date_diff('day', CAST(created_time AS DATE), DATE '2025-06-30') <= 14 THEN '8-14' WHEN date_diff('day', CAST(created_time AS DATE), DATE '2025-06-30') <= 30 THEN '15-30' ELSE 'over 30' END AS bucket
  FROM fact
  WHERE backlog_flag AND CAST(created_time AS DATE) <= DATE '2025-06-30') t ON t.bucket = b.age_bucket
  GROUP BY b.bucket_order, b.age_bucket
  ORDER BY b.bucket_order
