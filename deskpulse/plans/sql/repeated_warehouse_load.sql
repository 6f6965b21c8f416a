-- repeated_warehouse_load: reference query over the views of ticket_warehouse.sql.
WITH seen AS (
  SELECT dimension, member_name, min(batch_id) AS first_batch_id
  FROM (SELECT batch_id, trim(priority, ' ') AS priority, trim(status, ' ') AS status, trim(agent_group, ' ') AS agent_group,
          trim(topic, ' ') AS topic, trim(country, ' ') AS country, trim(support_level, ' ') AS support_level FROM clean_all)
  UNPIVOT (member_name FOR dimension IN (priority, status, agent_group, topic, country, support_level))
  WHERE member_name <> ''
  GROUP BY dimension, member_name
),
loaded AS (
  SELECT dimension, member_id, member_name, CAST(NULL AS BIGINT) AS first_batch_id FROM existing
  UNION ALL
  SELECT s.dimension, CAST(coalesce(t.top_id, 0) + row_number() OVER (PARTITION BY s.dimension ORDER BY s.first_batch_id, s.member_name) AS INTEGER),
    s.member_name, s.first_batch_id
  FROM seen s LEFT JOIN top_ids t ON t.dimension = s.dimension
  WHERE NOT EXISTS (SELECT 1 FROM existing e WHERE e.dimension = s.dimension AND e.member_name = s.member_name)
),
used AS (
  SELECT dimension, member_name, count(*) AS tickets
  FROM (SELECT priority_name AS priority, status_name AS status, agent_group_name AS agent_group, topic_name AS topic,
          country_name AS country, support_level_name AS support_level FROM named)
  UNPIVOT (member_name FOR dimension IN (priority, status, agent_group, topic, country, support_level))
  GROUP BY dimension, member_name
)
SELECT l.dimension, l.member_id, l.member_name, l.first_batch_id, coalesce(u.tickets, 0) AS tickets
FROM loaded l LEFT JOIN used u ON u.dimension = l.dimension AND u.member_name = l.member_name
