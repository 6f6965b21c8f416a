-- reconcile_log_with_fact: reference query over the views of ticket_warehouse.sql.
WITH events AS (SELECT DISTINCT ON (event_id) * FROM ticket_status_log WHERE event_time IS NOT NULL),
logged AS (
  SELECT ticket_id, arg_max(s, struct_pack(t := event_time, q := seq, i := event_id)) AS status,
    max(event_time) FILTER (s = 'resolved') AS resolution_time, max(event_time) FILTER (s = 'closed') AS close_time
  FROM (SELECT *, lower(regexp_replace(status, '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g')) AS s FROM events) GROUP BY ticket_id
),
loaded AS (SELECT ticket_id, lower(regexp_replace(status_name, '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g')) AS status, resolution_time, close_time FROM named),
pairs AS (SELECT l.ticket_id, f.status AS fs, l.status AS ls, f.resolution_time AS fr, l.resolution_time AS lr, f.close_time AS fc, l.close_time AS lc
  FROM loaded f JOIN logged l ON l.ticket_id = f.ticket_id)
SELECT ticket_id, 'missing_in_log' AS problem, CAST(NULL AS VARCHAR) AS fact_value, CAST(NULL AS VARCHAR) AS log_value FROM loaded WHERE ticket_id NOT IN (SELECT ticket_id FROM logged)
UNION ALL SELECT ticket_id, 'missing_in_fact', NULL, NULL FROM logged WHERE ticket_id NOT IN (SELECT ticket_id FROM loaded)
UNION ALL SELECT ticket_id, 'status', fs, ls FROM pairs WHERE fs IS DISTINCT FROM ls
UNION ALL SELECT ticket_id, 'resolution_time', strftime(fr, '%Y-%m-%d %H:%M:%S'), strftime(lr, '%Y-%m-%d %H:%M:%S') FROM pairs WHERE fr IS DISTINCT FROM lr
UNION ALL SELECT ticket_id, 'close_time', strftime(fc, '%Y-%m-%d %H:%M:%S'), strftime(lc, '%Y-%m-%d %H:%M:%S') FROM pairs WHERE fc IS DISTINCT FROM lc
