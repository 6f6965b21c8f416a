-- dashboard_cube: reference query over the views of ticket_warehouse.sql.
SELECT date_trunc('month', created_time)::TIMESTAMP AS month_start, priority_name, agent_group_name, topic_name, country_name, support_level_name, source,
  count(*) AS tickets, CAST(count_if(backlog_flag) AS BIGINT) AS backlog_tickets, CAST(count_if(response_sla_flag_bool) AS BIGINT) AS response_sla_met,
  CAST(count_if(resolution_sla_flag_bool) AS BIGINT) AS resolution_sla_met, count(satisfaction_score) AS surveyed_tickets,
  count(*) FILTER (satisfaction_score = 3) AS satisfied_tickets, CAST(coalesce(sum(agent_interactions), 0) AS BIGINT) AS interactions,
  count(resolution_minutes) AS timed_tickets, coalesce(sum(resolution_minutes), 0.0) AS resolution_minutes
FROM named GROUP BY ALL
