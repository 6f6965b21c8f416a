-- backlog_by_day_from_history: reference query over the views of ticket_warehouse.sql.
WITH ev AS (SELECT ticket_id, CASE lower(regexp_replace(status, '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g')) WHEN 'new' THEN 'New' WHEN 'open' THEN 'Open' WHEN 'in progress' THEN 'In Progress' WHEN 'pending' THEN 'Pending' WHEN 'resolved' THEN 'Resolved' WHEN 'closed' THEN 'Closed' ELSE lower(regexp_replace(status, '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g')) END AS st, event_time, seq, event_id
  FROM (SELECT DISTINCT ON (event_id) *
  FROM ticket_status_log
  WHERE event_time IS NOT NULL)), days AS (SELECT CAST(unnest(generate_series(min(CAST(event_time AS DATE)), max(CAST(event_time AS DATE)), INTERVAL 1 DAY)) AS DATE) AS day
  FROM ev), eod AS (SELECT d.day, e.ticket_id, arg_max(e.st, struct_pack(t := e.event_time, q := e.seq, i := e.event_id)) AS st
  FROM days d
  JOIN ev e ON e.event_time < CAST(d.day AS TIMESTAMP) + INTERVAL 1 DAY
  GROUP BY d.day, e.ticket_id) SELECT d.day, CAST(count(e.ticket_id) AS BIGINT) AS backlog_tickets
  FROM days d
  LEFT JOIN eod e ON e.day = d.day AND e.st IN ('New', 'Open', 'In Progress')
  GROUP BY d.day
  ORDER BY d.day
