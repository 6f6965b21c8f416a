-- reopen_rate: reference query over the views of ticket_warehouse.sql.
SELECT count(*) AS resolved_tickets, count_if(reopened) AS reopened_tickets, CASE WHEN count(*) > 0 THEN CAST((20000 * CAST(count_if(reopened) AS HUGEINT) + count(*)) // (2 * CAST(count(*) AS HUGEINT)) AS DOUBLE) / 100 END AS reopen_rate_pct
  FROM (SELECT ticket_id, bool_or(s IN ('new', 'open', 'in progress') AND seen_done) AS reopened
  FROM (SELECT ticket_id, lower(regexp_replace(status, '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g')) AS s, bool_or(lower(regexp_replace(status, '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g')) IN ('resolved', 'closed')) OVER (PARTITION BY ticket_id
  ORDER BY event_time, seq, event_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen_done, bool_or(lower(regexp_replace(status, '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g')) IN ('resolved', 'closed')) OVER (PARTITION BY ticket_id) AS any_done
  FROM (SELECT DISTINCT ON (event_id) event_id, ticket_id, seq, event_time, status, changed_by
  FROM ticket_status_log
  WHERE event_time IS NOT NULL))
  WHERE any_done
  GROUP BY ticket_id)
