-- agent_scorecard: reference query over the views of ticket_warehouse.sql.
SELECT agent_group_name, agent_name, count(*) AS tickets, count_if(backlog_flag) AS backlog_tickets, quantile_cont(resolution_minutes, 0.5) AS median_resolution_minutes, CASE WHEN count(resolution_sla_flag_bool) > 0 THEN CAST((20000 * CAST(count_if(resolution_sla_flag_bool) AS HUGEINT) + count(resolution_sla_flag_bool)) // (2 * CAST(count(resolution_sla_flag_bool) AS HUGEINT)) AS DOUBLE) / 100 END AS resolution_sla_compliance_pct, CASE WHEN count(agent_interactions) > 0 THEN sign(sum(agent_interactions)) * CAST((200 * abs(CAST(sum(agent_interactions) AS HUGEINT)) + count(agent_interactions)) // (2 * CAST(count(agent_interactions) AS HUGEINT)) AS DOUBLE) / 100 END AS avg_agent_interactions, CASE WHEN count(satisfaction_score) > 0 THEN CAST((20000 * CAST(count_if(satisfaction_score = 3) AS HUGEINT) + count(satisfaction_score)) // (2 * CAST(count(satisfaction_score) AS HUGEINT)) AS DOUBLE) / 100 END AS satisfaction_rate_pct
  FROM named
  GROUP BY 1, 2
  ORDER BY agent_group_name, tickets DESC, agent_name ASC NULLS LAST
