-- status_transition_matrix: reference query over the views of ticket_warehouse.sql.
SELECT st AS from_status, next_st AS to_status, count(*) AS transitions, count(DISTINCT ticket_id) AS tickets, quantile_cont((epoch_us(next_time) - epoch_us(event_time)) / 60000000.0, 0.5) AS median_minutes
  FROM (SELECT ticket_id, CASE lower(regexp_replace(status, '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g')) WHEN 'new' THEN 'New' WHEN 'open' THEN 'Open' WHEN 'in progress' THEN 'In Progress' WHEN 'pending' THEN 'Pending' WHEN 'resolved' THEN 'Resolved' WHEN 'closed' THEN 'Closed' ELSE lower(regexp_replace(status, '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g')) END AS st, event_time, lead(CASE lower(regexp_replace(status, '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g')) WHEN 'new' THEN 'New' WHEN 'open' THEN 'Open' WHEN 'in progress' THEN 'In Progress' WHEN 'pending' THEN 'Pending' WHEN 'resolved' THEN 'Resolved' WHEN 'closed' THEN 'Closed' ELSE lower(regexp_replace(status, '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g')) END) OVER w AS next_st, lead(event_time) OVER w AS next_time
  FROM (SELECT DISTINCT ON (event_id) event_id, ticket_id, seq, event_time, status, changed_by
  FROM ticket_status_log
  WHERE event_time IS NOT NULL) WINDOW w AS (PARTITION BY ticket_id
  ORDER BY event_time, seq, event_id))
  WHERE next_time IS NOT NULL
  GROUP BY 1, 2
  ORDER BY 1, 2
