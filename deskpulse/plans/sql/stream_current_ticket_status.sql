-- stream_current_ticket_status: reference query over the views of ticket_warehouse.sql.
SELECT ticket_id, st AS status, event_time AS status_time, changed_by, events
  FROM (SELECT ticket_id, CASE lower(regexp_replace(status, '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g')) WHEN 'new' THEN 'New' WHEN 'open' THEN 'Open' WHEN 'in progress' THEN 'In Progress' WHEN 'pending' THEN 'Pending' WHEN 'resolved' THEN 'Resolved' WHEN 'closed' THEN 'Closed' ELSE lower(regexp_replace(status, '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g')) END AS st, event_time, changed_by, count(*) OVER (PARTITION BY ticket_id) AS events, row_number() OVER (PARTITION BY ticket_id
  ORDER BY event_time DESC, seq DESC, event_id DESC) AS rn
  FROM (SELECT DISTINCT ON (event_id) event_id, ticket_id, seq, event_time, status, changed_by
  FROM ticket_status_log
  WHERE event_time IS NOT NULL))
  WHERE rn = 1
