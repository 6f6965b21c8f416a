-- warehouse_quality_suite: reference query over the views of ticket_warehouse.sql.
SELECT check_name, CAST(actual AS BIGINT) AS actual, CAST(expected AS BIGINT) AS expected, coalesce(actual = expected, false) AS passed
  FROM (SELECT 'row_count' AS check_name, (SELECT count(*)
  FROM fact) AS actual, (SELECT count(DISTINCT nullif(trim(ticket_id, ' '), ''))
  FROM ticket_export) AS expected
  UNION ALL SELECT 'duplicate_keys', (SELECT count(*)
  FROM (SELECT ticket_id
  FROM fact
  WHERE ticket_id IS NOT NULL
  GROUP BY 1
  HAVING count(*) > 1)), 0
  UNION ALL SELECT 'null_keys', (SELECT count_if(ticket_id IS NULL)
  FROM fact), 0
  UNION ALL SELECT 'chronology_rows', (SELECT count_if(NOT (created_time <= first_response_time AND first_response_time <= resolution_time AND resolution_time <= close_time))
  FROM fact), 0
  UNION ALL SELECT 'negative_duration_rows', (SELECT count_if(first_response_minutes < 0 OR resolution_minutes < 0)
  FROM fact), 0
  UNION ALL SELECT 'size_priority', (SELECT count(*)
  FROM members
  WHERE dimension = 'priority'), 4
  UNION ALL SELECT 'size_status', (SELECT count(*)
  FROM members
  WHERE dimension = 'status'), 5
  UNION ALL SELECT 'size_agent_group', (SELECT count(*)
  FROM members
  WHERE dimension = 'agent_group'), 5
  UNION ALL SELECT 'size_topic', (SELECT count(*)
  FROM members
  WHERE dimension = 'topic'), 5
  UNION ALL SELECT 'size_country', (SELECT count(*)
  FROM members
  WHERE dimension = 'country'), 6
  UNION ALL SELECT 'size_support_level', (SELECT count(*)
  FROM members
  WHERE dimension = 'support_level'), 3
  UNION ALL SELECT 'orphans_priority', (SELECT count(*)
  FROM fact f
  WHERE NOT EXISTS (SELECT 1
  FROM members m
  WHERE m.dimension = 'priority' AND m.member_id = f.priority_id)), 0
  UNION ALL SELECT 'orphans_status', (SELECT count(*)
  FROM fact f
  WHERE NOT EXISTS (SELECT 1
  FROM members m
  WHERE m.dimension = 'status' AND m.member_id = f.status_id)), 0
  UNION ALL SELECT 'orphans_agent_group', (SELECT count(*)
  FROM fact f
  WHERE NOT EXISTS (SELECT 1
  FROM members m
  WHERE m.dimension = 'agent_group' AND m.member_id = f.agent_group_id)), 0
  UNION ALL SELECT 'orphans_topic', (SELECT count(*)
  FROM fact f
  WHERE NOT EXISTS (SELECT 1
  FROM members m
  WHERE m.dimension = 'topic' AND m.member_id = f.topic_id)), 0
  UNION ALL SELECT 'orphans_country', (SELECT count(*)
  FROM fact f
  WHERE NOT EXISTS (SELECT 1
  FROM members m
  WHERE m.dimension = 'country' AND m.member_id = f.country_id)), 0
  UNION ALL SELECT 'orphans_support_level', (SELECT count(*)
  FROM fact f
  WHERE NOT EXISTS (SELECT 1
  FROM members m
  WHERE m.dimension = 'support_level' AND m.member_id = f.support_level_id)), 0
  UNION ALL SELECT 'backlog_flag_mismatches', (SELECT count_if(f.backlog_flag <> (m.member_name IN ('New', 'Open', 'In Progress')))
  FROM fact f
  JOIN members m ON m.dimension = 'status' AND m.member_id = f.status_id), 0)
