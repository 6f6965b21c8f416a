-- kpi_restatements: reference query over the views of ticket_warehouse.sql.
WITH loads AS (SELECT batch_id AS load_id, lag(batch_id) OVER (ORDER BY batch_id) AS load_before FROM (SELECT DISTINCT batch_id FROM ticket_export)),
states AS (
  SELECT l.load_id, t.* FROM loads l JOIN trimmed t ON t.batch_id <= l.load_id
  WHERE t.ticket_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY l.load_id, t.ticket_id ORDER BY extracted_at DESC NULLS LAST, batch_id DESC NULLS LAST,
    status ASC NULLS FIRST, agent_name ASC NULLS FIRST, priority ASC NULLS FIRST, source ASC NULLS FIRST, topic ASC NULLS FIRST, agent_group ASC NULLS FIRST, created_time ASC NULLS FIRST, expected_sla_to_resolve ASC NULLS FIRST, expected_sla_to_first_response ASC NULLS FIRST, first_response_time ASC NULLS FIRST, sla_for_first_response ASC NULLS FIRST, resolution_time ASC NULLS FIRST, sla_for_resolution ASC NULLS FIRST, close_time ASC NULLS FIRST, agent_interactions ASC NULLS FIRST, survey_results ASC NULLS FIRST, product_group ASC NULLS FIRST, support_level ASC NULLS FIRST, country ASC NULLS FIRST, latitude ASC NULLS FIRST, longitude ASC NULLS FIRST, satisfaction_score ASC NULLS FIRST) = 1
),
figures AS (
  SELECT load_id, created_date, metric, value
  FROM (SELECT load_id, CAST(created_time AS DATE) AS created_date, count(*) AS tickets, count_if(backlog_flag) AS backlog_tickets,
          count_if(resolution_sla_flag_bool) AS resolution_sla_met
        FROM states
        WHERE created_time IS NOT NULL AND priority IS NOT NULL AND status IS NOT NULL AND agent_group IS NOT NULL AND topic IS NOT NULL
          AND country IS NOT NULL AND support_level IS NOT NULL
        GROUP BY load_id, created_date)
  UNPIVOT (value FOR metric IN (tickets, backlog_tickets, resolution_sla_met))
),
days AS (SELECT DISTINCT created_date, metric FROM figures)
SELECT l.load_id AS batch_id, d.created_date, d.metric, CAST(coalesce(o.value, 0) AS BIGINT) AS old_value, CAST(coalesce(n.value, 0) AS BIGINT) AS new_value
FROM loads l CROSS JOIN days d
LEFT JOIN figures n ON n.load_id = l.load_id AND n.created_date = d.created_date AND n.metric = d.metric
LEFT JOIN figures o ON o.load_id = l.load_before AND o.created_date = d.created_date AND o.metric = d.metric
WHERE coalesce(o.value, 0) <> coalesce(n.value, 0)
