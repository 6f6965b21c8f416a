-- reopen_rate_by_agent_group: reference query over the views of ticket_warehouse.sql.
SELECT n.agent_group_name, count(*) AS resolved_tickets, count_if(f.reopened) AS reopened_tickets, CASE WHEN count(*) > 0 THEN CAST((20000 * CAST(count_if(f.reopened) AS HUGEINT) + count(*)) // (2 * CAST(count(*) AS HUGEINT)) AS DOUBLE) / 100 END AS reopen_rate_pct
  FROM (SELECT ticket_id, coalesce(max(CASE WHEN s IN ('new', 'open', 'in progress') THEN struct_pack(t := event_time, q := seq, i := event_id) END) > min(CASE WHEN s IN ('resolved', 'closed') THEN struct_pack(t := event_time, q := seq, i := event_id) END), false) AS reopened
  FROM (SELECT *, lower(regexp_replace(status, '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g')) AS s
  FROM ticket_status_log
  WHERE event_time IS NOT NULL)
  GROUP BY ticket_id
  HAVING count_if(s IN ('resolved', 'closed')) > 0) f
  JOIN named n ON n.ticket_id = f.ticket_id
  GROUP BY 1
  ORDER BY reopen_rate_pct DESC NULLS LAST, agent_group_name
