-- avg_interactions: reference query over the views of ticket_warehouse.sql.
SELECT CASE WHEN count(agent_interactions) > 0 THEN sign(sum(agent_interactions)) * CAST((200 * abs(CAST(sum(agent_interactions) AS HUGEINT)) + count(agent_interactions)) // (2 * CAST(count(agent_interactions) AS HUGEINT)) AS DOUBLE) / 100 END AS avg_agent_interactions
  FROM fact
