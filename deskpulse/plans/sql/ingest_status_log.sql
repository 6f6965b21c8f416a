-- ingest_status_log: reference query over the views of ticket_warehouse.sql.
SELECT l.event_id, l.ticket_id, l.seq, l.event_time, CASE lower(regexp_replace(l.status, '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g')) WHEN 'new' THEN 'New' WHEN 'open' THEN 'Open' WHEN 'in progress' THEN 'In Progress' WHEN 'pending' THEN 'Pending' WHEN 'resolved' THEN 'Resolved' WHEN 'closed' THEN 'Closed' ELSE lower(regexp_replace(l.status, '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g')) END AS status, l.changed_by, l.logged_at, l.comment, CAST(l.event_time AS DATE) AS event_date, NOT EXISTS (SELECT 1
  FROM ticket_export e
  WHERE nullif(trim(e.ticket_id, ' '), '') = l.ticket_id) AS is_orphan
  FROM (SELECT DISTINCT ON (event_id) *
  FROM ticket_status_log
  WHERE event_time IS NOT NULL AND lower(regexp_replace(status, '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g')) IN ('new', 'open', 'in progress', 'pending', 'resolved', 'closed')) l
