-- first_response_from_history: reference query over the views of ticket_warehouse.sql.
SELECT f.ticket_id, h.first_event_time, (epoch_us(h.first_event_time) - epoch_us(f.created_time)) / 60000000.0 AS first_response_minutes, f.first_response_minutes AS fact_first_response_minutes
  FROM fact f
  LEFT JOIN (SELECT ticket_id, min(event_time) AS first_event_time
  FROM (SELECT DISTINCT ON (event_id) *
  FROM ticket_status_log
  WHERE event_time IS NOT NULL)
  WHERE seq <> 0
  GROUP BY ticket_id) h ON h.ticket_id = f.ticket_id
