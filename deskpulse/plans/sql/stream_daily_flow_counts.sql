-- stream_daily_flow_counts: reference query over the views of ticket_warehouse.sql.
SELECT CAST(event_time AS DATE) AS event_date, count(DISTINCT CASE WHEN s = 'new' THEN ticket_id END) AS opened, count_if(s = 'resolved') AS resolved, count_if(s = 'closed') AS closed, count_if(seq = 3) AS reopened
  FROM (SELECT *, lower(regexp_replace(status, '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g')) AS s
  FROM (SELECT DISTINCT ON (event_id) event_id, ticket_id, seq, event_time, status, changed_by
  FROM ticket_status_log
  WHERE event_time IS NOT NULL))
  GROUP BY 1
  ORDER BY 1
