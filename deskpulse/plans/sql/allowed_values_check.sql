-- allowed_values_check: reference query over the views of ticket_warehouse.sql.
WITH obs AS (SELECT column_name, value, count(*) AS n
  FROM (UNPIVOT (SELECT status, priority, source, topic, agent_group, survey_results, product_group, support_level, country, sla_for_first_response, sla_for_resolution
  FROM ticket_export) ON status, priority, source, topic, agent_group, survey_results, product_group, support_level, country, sla_for_first_response, sla_for_resolution INTO NAME column_name VALUE value)
  GROUP BY 1, 2), dom AS (SELECT DISTINCT column_name, allowed_value AS value
  FROM value_domains
  WHERE column_name IN ('status', 'priority', 'source', 'topic', 'agent_group', 'survey_results', 'product_group', 'support_level', 'country', 'sla_for_first_response', 'sla_for_resolution')) SELECT o.column_name, o.value, 'unexpected' AS problem, o.n AS rows
  FROM obs o
  WHERE NOT EXISTS (SELECT 1
  FROM dom d
  WHERE d.column_name = o.column_name AND d.value = o.value)
  UNION ALL SELECT d.column_name, d.value, 'missing', 0
  FROM dom d
  WHERE NOT EXISTS (SELECT 1
  FROM obs o
  WHERE o.column_name = d.column_name AND o.value = d.value)
