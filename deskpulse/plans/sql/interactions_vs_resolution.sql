-- interactions_vs_resolution: reference query over the views of ticket_warehouse.sql.
SELECT agent_interactions, count(*) AS tickets, CASE WHEN (count(resolution_minutes) * 60000000) > 0 THEN sign(sum(CAST(round(resolution_minutes * 60000000) AS HUGEINT))) * CAST((200 * abs(CAST(sum(CAST(round(resolution_minutes * 60000000) AS HUGEINT)) AS HUGEINT)) + (count(resolution_minutes) * 60000000)) // (2 * CAST((count(resolution_minutes) * 60000000) AS HUGEINT)) AS DOUBLE) / 100 END AS avg_resolution_minutes
  FROM fact
  GROUP BY agent_interactions
  ORDER BY agent_interactions ASC NULLS LAST
