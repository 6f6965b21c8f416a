-- ticket_change_history: reference query over the views of ticket_warehouse.sql.
WITH seen AS (
  SELECT * FROM trimmed WHERE ticket_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY ticket_id, extracted_at ORDER BY batch_id DESC, status ASC NULLS FIRST, agent_name ASC NULLS FIRST, priority ASC NULLS FIRST, source ASC NULLS FIRST, topic ASC NULLS FIRST, agent_group ASC NULLS FIRST, created_time ASC NULLS FIRST, expected_sla_to_resolve ASC NULLS FIRST, expected_sla_to_first_response ASC NULLS FIRST, first_response_time ASC NULLS FIRST, sla_for_first_response ASC NULLS FIRST, resolution_time ASC NULLS FIRST, sla_for_resolution ASC NULLS FIRST, close_time ASC NULLS FIRST, agent_interactions ASC NULLS FIRST, survey_results ASC NULLS FIRST, product_group ASC NULLS FIRST, support_level ASC NULLS FIRST, country ASC NULLS FIRST, latitude ASC NULLS FIRST, longitude ASC NULLS FIRST, satisfaction_score ASC NULLS FIRST) = 1
),
marked AS (
  SELECT *, lag(struct_pack(a := status, b := priority, c := agent_group, d := agent_name, e := topic, f := support_level, g := country)) OVER w
      IS NOT DISTINCT FROM struct_pack(a := status, b := priority, c := agent_group, d := agent_name, e := topic, f := support_level, g := country)
      AND row_number() OVER w > 1 AS same
  FROM seen WINDOW w AS (PARTITION BY ticket_id ORDER BY extracted_at)
),
versions AS (
  SELECT ticket_id, CAST(row_number() OVER w AS INTEGER) AS version, status, priority, agent_group, agent_name, topic, support_level, country, extracted_at AS valid_from,
    lead(extracted_at) OVER w AS valid_to, lead(extracted_at) OVER w IS NULL AS is_current
  FROM marked WHERE NOT same WINDOW w AS (PARTITION BY ticket_id ORDER BY extracted_at)
)
SELECT * FROM versions
