-- warehouse_constraint_check: reference query over the views of ticket_warehouse.sql.
SELECT table_name, constraint_name, CAST(violations AS BIGINT) AS violations
  FROM (SELECT 'dim_priority' AS table_name, 'pk_unique' AS constraint_name, (SELECT count(*)
  FROM (SELECT member_id
  FROM members
  WHERE dimension = 'priority' AND member_id IS NOT NULL
  GROUP BY 1
  HAVING count(*) > 1)) AS violations
  UNION ALL SELECT 'dim_priority', 'name_unique', (SELECT count(*)
  FROM (SELECT member_name
  FROM members
  WHERE dimension = 'priority' AND member_name IS NOT NULL
  GROUP BY 1
  HAVING count(*) > 1))
  UNION ALL SELECT 'dim_priority', 'name_not_null', (SELECT count_if(member_name IS NULL)
  FROM members
  WHERE dimension = 'priority')
  UNION ALL SELECT 'dim_priority', 'name_length', (SELECT count_if(length(member_name) > 50)
  FROM members
  WHERE dimension = 'priority')
  UNION ALL SELECT 'dim_status' AS table_name, 'pk_unique' AS constraint_name, (SELECT count(*)
  FROM (SELECT member_id
  FROM members
  WHERE dimension = 'status' AND member_id IS NOT NULL
  GROUP BY 1
  HAVING count(*) > 1)) AS violations
  UNION ALL SELECT 'dim_status', 'name_unique', (SELECT count(*)
  FROM (SELECT member_name
  FROM members
  WHERE dimension = 'status' AND member_name IS NOT NULL
  GROUP BY 1
  HAVING count(*) > 1))
  UNION ALL SELECT 'dim_status', 'name_not_null', (SELECT count_if(member_name IS NULL)
  FROM members
  WHERE dimension = 'status')
  UNION ALL SELECT 'dim_status', 'name_length', (SELECT count_if(length(member_name) > 50)
  FROM members
  WHERE dimension = 'status')
  UNION ALL SELECT 'dim_agent_group' AS table_name, 'pk_unique' AS constraint_name, (SELECT count(*)
  FROM (SELECT member_id
  FROM members
  WHERE dimension = 'agent_group' AND member_id IS NOT NULL
  GROUP BY 1
  HAVING count(*) > 1)) AS violations
  UNION ALL SELECT 'dim_agent_group', 'name_unique', (SELECT count(*)
  FROM (SELECT member_name
  FROM members
  WHERE dimension = 'agent_group' AND member_name IS NOT NULL
  GROUP BY 1
  HAVING count(*) > 1))
  UNION ALL SELECT 'dim_agent_group', 'name_not_null', (SELECT count_if(member_name IS NULL)
  FROM members
  WHERE dimension = 'agent_group')
  UNION ALL SELECT 'dim_agent_group', 'name_length', (SELECT count_if(length(member_name) > 100)
  FROM members
  WHERE dimension = 'agent_group')
  UNION ALL SELECT 'dim_topic' AS table_name, 'pk_unique' AS constraint_name, (SELECT count(*)
  FROM (SELECT member_id
  FROM members
  WHERE dimension = 'topic' AND member_id IS NOT NULL
  GROUP BY 1
  HAVING count(*) > 1)) AS violations
  UNION ALL SELECT 'dim_topic', 'name_unique', (SELECT count(*)
  FROM (SELECT member_name
  FROM members
  WHERE dimension = 'topic' AND member_name IS NOT NULL
  GROUP BY 1
  HAVING count(*) > 1))
  UNION ALL SELECT 'dim_topic', 'name_not_null', (SELECT count_if(member_name IS NULL)
  FROM members
  WHERE dimension = 'topic')
  UNION ALL SELECT 'dim_topic', 'name_length', (SELECT count_if(length(member_name) > 100)
  FROM members
  WHERE dimension = 'topic')
  UNION ALL SELECT 'dim_country' AS table_name, 'pk_unique' AS constraint_name, (SELECT count(*)
  FROM (SELECT member_id
  FROM members
  WHERE dimension = 'country' AND member_id IS NOT NULL
  GROUP BY 1
  HAVING count(*) > 1)) AS violations
  UNION ALL SELECT 'dim_country', 'name_unique', (SELECT count(*)
  FROM (SELECT member_name
  FROM members
  WHERE dimension = 'country' AND member_name IS NOT NULL
  GROUP BY 1
  HAVING count(*) > 1))
  UNION ALL SELECT 'dim_country', 'name_not_null', (SELECT count_if(member_name IS NULL)
  FROM members
  WHERE dimension = 'country')
  UNION ALL SELECT 'dim_country', 'name_length', (SELECT count_if(length(member_name) > 100)
  FROM members
  WHERE dimension = 'country')
  UNION ALL SELECT 'dim_support_level' AS table_name, 'pk_unique' AS constraint_name, (SELECT count(*)
  FROM (SELECT member_id
  FROM members
  WHERE dimension = 'support_level' AND member_id IS NOT NULL
  GROUP BY 1
  HAVING count(*) > 1)) AS violations
  UNION ALL SELECT 'dim_support_level', 'name_unique', (SELECT count(*)
  FROM (SELECT member_name
  FROM members
  WHERE dimension = 'support_level' AND member_name IS NOT NULL
  GROUP BY 1
  HAVING count(*) > 1))
  UNION ALL SELECT 'dim_support_level', 'name_not_null', (SELECT count_if(member_name IS NULL)
  FROM members
  WHERE dimension = 'support_level')
  UNION ALL SELECT 'dim_support_level', 'name_length', (SELECT count_if(length(member_name) > 50)
  FROM members
  WHERE dimension = 'support_level')
  UNION ALL SELECT 'fact_ticket', 'pk_unique', (SELECT count(*)
  FROM (SELECT ticket_id
  FROM fact
  WHERE ticket_id IS NOT NULL
  GROUP BY 1
  HAVING count(*) > 1))
  UNION ALL SELECT 'fact_ticket', 'pk_not_null', (SELECT count_if(ticket_id IS NULL)
  FROM fact)
  UNION ALL SELECT 'fact_ticket', 'created_not_null', (SELECT count_if(created_time IS NULL)
  FROM fact)
  UNION ALL SELECT 'fact_ticket', 'fk_priority_id', (SELECT count(*)
  FROM fact f
  WHERE f.priority_id IS NOT NULL AND NOT EXISTS (SELECT 1
  FROM members m
  WHERE m.dimension = 'priority' AND m.member_id = f.priority_id))
  UNION ALL SELECT 'fact_ticket', 'fk_status_id', (SELECT count(*)
  FROM fact f
  WHERE f.status_id IS NOT NULL AND NOT EXISTS (SELECT 1
  FROM members m
  WHERE m.dimension = 'status' AND m.member_id = f.status_id))
  UNION ALL SELECT 'fact_ticket', 'fk_agent_group_id', (SELECT count(*)
  FROM fact f
  WHERE f.agent_group_id IS NOT NULL AND NOT EXISTS (SELECT 1
  FROM members m
  WHERE m.dimension = 'agent_group' AND m.member_id = f.agent_group_id))
  UNION ALL SELECT 'fact_ticket', 'fk_topic_id', (SELECT count(*)
  FROM fact f
  WHERE f.topic_id IS NOT NULL AND NOT EXISTS (SELECT 1
  FROM members m
  WHERE m.dimension = 'topic' AND m.member_id = f.topic_id))
  UNION ALL SELECT 'fact_ticket', 'fk_country_id', (SELECT count(*)
  FROM fact f
  WHERE f.country_id IS NOT NULL AND NOT EXISTS (SELECT 1
  FROM members m
  WHERE m.dimension = 'country' AND m.member_id = f.country_id))
  UNION ALL SELECT 'fact_ticket', 'fk_support_level_id', (SELECT count(*)
  FROM fact f
  WHERE f.support_level_id IS NOT NULL AND NOT EXISTS (SELECT 1
  FROM members m
  WHERE m.dimension = 'support_level' AND m.member_id = f.support_level_id))
  UNION ALL SELECT 'fact_ticket', 'length_ticket_id', (SELECT count_if(length(ticket_id) > 50)
  FROM fact)
  UNION ALL SELECT 'fact_ticket', 'length_source', (SELECT count_if(length(source) > 50)
  FROM fact)
  UNION ALL SELECT 'fact_ticket', 'length_agent_name', (SELECT count_if(length(agent_name) > 100)
  FROM fact)
  UNION ALL SELECT 'fact_ticket', 'length_product_group', (SELECT count_if(length(product_group) > 100)
  FROM fact)
  UNION ALL SELECT 'fact_ticket', 'length_survey_results', (SELECT count_if(length(survey_results) > 50)
  FROM fact))
