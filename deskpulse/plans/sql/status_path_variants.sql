-- status_path_variants: reference query over the views of ticket_warehouse.sql.
WITH events AS (SELECT DISTINCT ON (event_id) * FROM ticket_status_log WHERE event_time IS NOT NULL),
paths AS (
  SELECT ticket_id, string_agg(CASE lower(regexp_replace(status, '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g')) WHEN 'new' THEN 'New' WHEN 'open' THEN 'Open' WHEN 'in progress' THEN 'In Progress' WHEN 'pending' THEN 'Pending' WHEN 'resolved' THEN 'Resolved' WHEN 'closed' THEN 'Closed' ELSE lower(regexp_replace(status, '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g')) END, ' > ' ORDER BY event_time, seq, event_id) AS path,
    (epoch_us(max(event_time)) - epoch_us(min(event_time))) / 60000000.0 AS minutes
  FROM events GROUP BY ticket_id
)
SELECT path, count(*) AS tickets, CAST((20000 * CAST(count(*) AS HUGEINT) + (SELECT count(*) FROM paths)) // (2 * (SELECT count(*) FROM paths)) AS DOUBLE) / 100 AS share_pct,
  quantile_cont(minutes, 0.5) AS median_minutes
FROM paths GROUP BY path
