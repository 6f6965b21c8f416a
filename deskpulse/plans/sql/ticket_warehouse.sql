-- Clean rows, upserted dimension members and the ticket fact, derived from
-- ticket_export and dimension_members; every reference query selects from these.
WITH txt AS (
  SELECT
    CASE WHEN ticket_id IS NULL OR ticket_id IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE ticket_id END AS ticket_id,
    CASE WHEN status IS NULL OR status IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE status END AS status,
    CASE WHEN priority IS NULL OR priority IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE priority END AS priority,
    CASE WHEN source IS NULL OR source IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE source END AS source,
    CASE WHEN topic IS NULL OR topic IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE topic END AS topic,
    CASE WHEN agent_group IS NULL OR agent_group IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE agent_group END AS agent_group,
    CASE WHEN agent_name IS NULL OR agent_name IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE agent_name END AS agent_name,
    CASE WHEN created_time IS NULL OR created_time IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE created_time END AS created_time,
    CASE WHEN expected_sla_to_resolve IS NULL OR expected_sla_to_resolve IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE expected_sla_to_resolve END AS expected_sla_to_resolve,
    CASE WHEN expected_sla_to_first_response IS NULL OR expected_sla_to_first_response IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE expected_sla_to_first_response END AS expected_sla_to_first_response,
    CASE WHEN first_response_time IS NULL OR first_response_time IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE first_response_time END AS first_response_time,
    CASE WHEN sla_for_first_response IS NULL OR sla_for_first_response IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE sla_for_first_response END AS sla_for_first_response,
    CASE WHEN resolution_time IS NULL OR resolution_time IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE resolution_time END AS resolution_time,
    CASE WHEN sla_for_resolution IS NULL OR sla_for_resolution IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE sla_for_resolution END AS sla_for_resolution,
    CASE WHEN close_time IS NULL OR close_time IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE close_time END AS close_time,
    CASE WHEN agent_interactions IS NULL OR agent_interactions IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE agent_interactions END AS agent_interactions,
    CASE WHEN survey_results IS NULL OR survey_results IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE survey_results END AS survey_results,
    CASE WHEN product_group IS NULL OR product_group IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE product_group END AS product_group,
    CASE WHEN support_level IS NULL OR support_level IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE support_level END AS support_level,
    CASE WHEN country IS NULL OR country IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE country END AS country,
    CASE WHEN latitude IS NULL OR latitude IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE latitude END AS latitude,
    CASE WHEN longitude IS NULL OR longitude IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE longitude END AS longitude,
    batch_id, extracted_at
  FROM ticket_export
),
typed AS (
  SELECT
    ticket_id,
    status,
    priority,
    source,
    topic,
    agent_group,
    agent_name,
    CASE WHEN regexp_matches(created_time, '^(\d{4})-(\d{2})-(\d{2}) (\d{1,2}):(\d{2})(:(\d{2}))?$') AND CAST(coalesce(nullif(regexp_extract(created_time, '^(\d{4})-(\d{2})-(\d{2}) (\d{1,2}):(\d{2})(:(\d{2}))?$', 7), ''), '0') AS BIGINT) < 60 THEN try(make_timestamp(CAST(regexp_extract(created_time, '^(\d{4})-(\d{2})-(\d{2}) (\d{1,2}):(\d{2})(:(\d{2}))?$', 1) AS BIGINT), CAST(regexp_extract(created_time, '^(\d{4})-(\d{2})-(\d{2}) (\d{1,2}):(\d{2})(:(\d{2}))?$', 2) AS BIGINT), CAST(regexp_extract(created_time, '^(\d{4})-(\d{2})-(\d{2}) (\d{1,2}):(\d{2})(:(\d{2}))?$', 3) AS BIGINT), CAST(regexp_extract(created_time, '^(\d{4})-(\d{2})-(\d{2}) (\d{1,2}):(\d{2})(:(\d{2}))?$', 4) AS BIGINT), CAST(regexp_extract(created_time, '^(\d{4})-(\d{2})-(\d{2}) (\d{1,2}):(\d{2})(:(\d{2}))?$', 5) AS BIGINT), CAST(CAST(coalesce(nullif(regexp_extract(created_time, '^(\d{4})-(\d{2})-(\d{2}) (\d{1,2}):(\d{2})(:(\d{2}))?$', 7), ''), '0') AS BIGINT) AS DOUBLE))) END AS created_time,
    CASE WHEN regexp_matches(expected_sla_to_resolve, '^(\d{4})-(\d{2})-(\d{2}) (\d{1,2}):(\d{2})(:(\d{2}))?$') AND CAST(coalesce(nullif(regexp_extract(expected_sla_to_resolve, '^(\d{4})-(\d{2})-(\d{2}) (\d{1,2}):(\d{2})(:(\d{2}))?$', 7), ''), '0') AS BIGINT) < 60 THEN try(make_timestamp(CAST(regexp_extract(expected_sla_to_resolve, '^(\d{4})-(\d{2})-(\d{2}) (\d{1,2}):(\d{2})(:(\d{2}))?$', 1) AS BIGINT), CAST(regexp_extract(expected_sla_to_resolve, '^(\d{4})-(\d{2})-(\d{2}) (\d{1,2}):(\d{2})(:(\d{2}))?$', 2) AS BIGINT), CAST(regexp_extract(expected_sla_to_resolve, '^(\d{4})-(\d{2})-(\d{2}) (\d{1,2}):(\d{2})(:(\d{2}))?$', 3) AS BIGINT), CAST(regexp_extract(expected_sla_to_resolve, '^(\d{4})-(\d{2})-(\d{2}) (\d{1,2}):(\d{2})(:(\d{2}))?$', 4) AS BIGINT), CAST(regexp_extract(expected_sla_to_resolve, '^(\d{4})-(\d{2})-(\d{2}) (\d{1,2}):(\d{2})(:(\d{2}))?$', 5) AS BIGINT), CAST(CAST(coalesce(nullif(regexp_extract(expected_sla_to_resolve, '^(\d{4})-(\d{2})-(\d{2}) (\d{1,2}):(\d{2})(:(\d{2}))?$', 7), ''), '0') AS BIGINT) AS DOUBLE))) END AS expected_sla_to_resolve,
    CASE WHEN regexp_matches(expected_sla_to_first_response, '^(\d{4})-(\d{2})-(\d{2}) (\d{1,2}):(\d{2})(:(\d{2}))?$') AND CAST(coalesce(nullif(regexp_extract(expected_sla_to_first_response, '^(\d{4})-(\d{2})-(\d{2}) (\d{1,2}):(\d{2})(:(\d{2}))?$', 7), ''), '0') AS BIGINT) < 60 THEN try(make_timestamp(CAST(regexp_extract(expected_sla_to_first_response, '^(\d{4})-(\d{2})-(\d{2}) (\d{1,2}):(\d{2})(:(\d{2}))?$', 1) AS BIGINT), CAST(regexp_extract(expected_sla_to_first_response, '^(\d{4})-(\d{2})-(\d{2}) (\d{1,2}):(\d{2})(:(\d{2}))?$', 2) AS BIGINT), CAST(regexp_extract(expected_sla_to_first_response, '^(\d{4})-(\d{2})-(\d{2}) (\d{1,2}):(\d{2})(:(\d{2}))?$', 3) AS BIGINT), CAST(regexp_extract(expected_sla_to_first_response, '^(\d{4})-(\d{2})-(\d{2}) (\d{1,2}):(\d{2})(:(\d{2}))?$', 4) AS BIGINT), CAST(regexp_extract(expected_sla_to_first_response, '^(\d{4})-(\d{2})-(\d{2}) (\d{1,2}):(\d{2})(:(\d{2}))?$', 5) AS BIGINT), CAST(CAST(coalesce(nullif(regexp_extract(expected_sla_to_first_response, '^(\d{4})-(\d{2})-(\d{2}) (\d{1,2}):(\d{2})(:(\d{2}))?$', 7), ''), '0') AS BIGINT) AS DOUBLE))) END AS expected_sla_to_first_response,
    CASE WHEN regexp_matches(first_response_time, '^(\d{4})-(\d{2})-(\d{2}) (\d{1,2}):(\d{2})(:(\d{2}))?$') AND CAST(coalesce(nullif(regexp_extract(first_response_time, '^(\d{4})-(\d{2})-(\d{2}) (\d{1,2}):(\d{2})(:(\d{2}))?$', 7), ''), '0') AS BIGINT) < 60 THEN try(make_timestamp(CAST(regexp_extract(first_response_time, '^(\d{4})-(\d{2})-(\d{2}) (\d{1,2}):(\d{2})(:(\d{2}))?$', 1) AS BIGINT), CAST(regexp_extract(first_response_time, '^(\d{4})-(\d{2})-(\d{2}) (\d{1,2}):(\d{2})(:(\d{2}))?$', 2) AS BIGINT), CAST(regexp_extract(first_response_time, '^(\d{4})-(\d{2})-(\d{2}) (\d{1,2}):(\d{2})(:(\d{2}))?$', 3) AS BIGINT), CAST(regexp_extract(first_response_time, '^(\d{4})-(\d{2})-(\d{2}) (\d{1,2}):(\d{2})(:(\d{2}))?$', 4) AS BIGINT), CAST(regexp_extract(first_response_time, '^(\d{4})-(\d{2})-(\d{2}) (\d{1,2}):(\d{2})(:(\d{2}))?$', 5) AS BIGINT), CAST(CAST(coalesce(nullif(regexp_extract(first_response_time, '^(\d{4})-(\d{2})-(\d{2}) (\d{1,2}):(\d{2})(:(\d{2}))?$', 7), ''), '0') AS BIGINT) AS DOUBLE))) END AS first_response_time,
    sla_for_first_response,
    CASE WHEN regexp_matches(resolution_time, '^(\d{4})-(\d{2})-(\d{2}) (\d{1,2}):(\d{2})(:(\d{2}))?$') AND CAST(coalesce(nullif(regexp_extract(resolution_time, '^(\d{4})-(\d{2})-(\d{2}) (\d{1,2}):(\d{2})(:(\d{2}))?$', 7), ''), '0') AS BIGINT) < 60 THEN try(make_timestamp(CAST(regexp_extract(resolution_time, '^(\d{4})-(\d{2})-(\d{2}) (\d{1,2}):(\d{2})(:(\d{2}))?$', 1) AS BIGINT), CAST(regexp_extract(resolution_time, '^(\d{4})-(\d{2})-(\d{2}) (\d{1,2}):(\d{2})(:(\d{2}))?$', 2) AS BIGINT), CAST(regexp_extract(resolution_time, '^(\d{4})-(\d{2})-(\d{2}) (\d{1,2}):(\d{2})(:(\d{2}))?$', 3) AS BIGINT), CAST(regexp_extract(resolution_time, '^(\d{4})-(\d{2})-(\d{2}) (\d{1,2}):(\d{2})(:(\d{2}))?$', 4) AS BIGINT), CAST(regexp_extract(resolution_time, '^(\d{4})-(\d{2})-(\d{2}) (\d{1,2}):(\d{2})(:(\d{2}))?$', 5) AS BIGINT), CAST(CAST(coalesce(nullif(regexp_extract(resolution_time, '^(\d{4})-(\d{2})-(\d{2}) (\d{1,2}):(\d{2})(:(\d{2}))?$', 7), ''), '0') AS BIGINT) AS DOUBLE))) END AS resolution_time,
    sla_for_resolution,
    CASE WHEN regexp_matches(close_time, '^(\d{4})-(\d{2})-(\d{2}) (\d{1,2}):(\d{2})(:(\d{2}))?$') AND CAST(coalesce(nullif(regexp_extract(close_time, '^(\d{4})-(\d{2})-(\d{2}) (\d{1,2}):(\d{2})(:(\d{2}))?$', 7), ''), '0') AS BIGINT) < 60 THEN try(make_timestamp(CAST(regexp_extract(close_time, '^(\d{4})-(\d{2})-(\d{2}) (\d{1,2}):(\d{2})(:(\d{2}))?$', 1) AS BIGINT), CAST(regexp_extract(close_time, '^(\d{4})-(\d{2})-(\d{2}) (\d{1,2}):(\d{2})(:(\d{2}))?$', 2) AS BIGINT), CAST(regexp_extract(close_time, '^(\d{4})-(\d{2})-(\d{2}) (\d{1,2}):(\d{2})(:(\d{2}))?$', 3) AS BIGINT), CAST(regexp_extract(close_time, '^(\d{4})-(\d{2})-(\d{2}) (\d{1,2}):(\d{2})(:(\d{2}))?$', 4) AS BIGINT), CAST(regexp_extract(close_time, '^(\d{4})-(\d{2})-(\d{2}) (\d{1,2}):(\d{2})(:(\d{2}))?$', 5) AS BIGINT), CAST(CAST(coalesce(nullif(regexp_extract(close_time, '^(\d{4})-(\d{2})-(\d{2}) (\d{1,2}):(\d{2})(:(\d{2}))?$', 7), ''), '0') AS BIGINT) AS DOUBLE))) END AS close_time,
    CASE WHEN regexp_matches(agent_interactions, '^[0-9]+$') THEN TRY_CAST(agent_interactions AS INTEGER) END AS agent_interactions,
    survey_results,
    product_group,
    support_level,
    country,
    CASE WHEN regexp_matches(latitude, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(latitude AS DOUBLE) END AS latitude,
    CASE WHEN regexp_matches(longitude, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(longitude AS DOUBLE) END AS longitude,
    batch_id, extracted_at
  FROM txt
),
clean_all AS (
  SELECT
    ticket_id,
    status,
    priority,
    source,
    topic,
    agent_group,
    agent_name,
    created_time,
    expected_sla_to_resolve,
    expected_sla_to_first_response,
    first_response_time,
    sla_for_first_response,
    resolution_time,
    sla_for_resolution,
    close_time,
    agent_interactions,
    survey_results,
    product_group,
    support_level,
    country,
    latitude,
    longitude,
    (epoch_us(first_response_time) - epoch_us(created_time)) / 60000000.0 AS first_response_minutes,
    (epoch_us(resolution_time) - epoch_us(created_time)) / 60000000.0 AS resolution_minutes,
    coalesce(first_response_time <= expected_sla_to_first_response, false) AS response_sla_met_recalc,
    coalesce(resolution_time <= expected_sla_to_resolve, false) AS resolution_sla_met_recalc,
    coalesce(regexp_replace(sla_for_first_response, '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g') = 'Met', false) AS response_sla_flag_bool,
    coalesce(regexp_replace(sla_for_resolution, '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g') = 'Met', false) AS resolution_sla_flag_bool,
    coalesce(regexp_replace(status, '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g') IN ('New', 'Open', 'In Progress'), false) AS backlog_flag,
    CAST(CASE survey_results WHEN 'Satisfied' THEN 3 WHEN 'Neutral' THEN 2 WHEN 'Dissatisfied' THEN 1 END AS INTEGER)
      AS satisfaction_score,
    batch_id, extracted_at
  FROM typed
),
clean AS (SELECT * EXCLUDE (batch_id, extracted_at) FROM clean_all),
cand AS (
  SELECT DISTINCT dimension, member_name FROM (
    SELECT 'priority' AS dimension, nullif(trim(priority, ' '), '') AS member_name FROM clean
    UNION ALL SELECT 'status' AS dimension, nullif(trim(status, ' '), '') AS member_name FROM clean
    UNION ALL SELECT 'agent_group' AS dimension, nullif(trim(agent_group, ' '), '') AS member_name FROM clean
    UNION ALL SELECT 'topic' AS dimension, nullif(trim(topic, ' '), '') AS member_name FROM clean
    UNION ALL SELECT 'country' AS dimension, nullif(trim(country, ' '), '') AS member_name FROM clean
    UNION ALL SELECT 'support_level' AS dimension, nullif(trim(support_level, ' '), '') AS member_name FROM clean
  ) WHERE member_name IS NOT NULL
),
existing AS (SELECT DISTINCT dimension, member_id, member_name FROM dimension_members),
top_ids AS (SELECT dimension, max(member_id) AS top_id FROM existing GROUP BY dimension),
new_members AS (
  SELECT c.dimension,
         CAST(coalesce(t.top_id, 0) + row_number() OVER (PARTITION BY c.dimension ORDER BY c.member_name) AS INTEGER)
           AS member_id,
         c.member_name
  FROM cand c LEFT JOIN top_ids t ON t.dimension = c.dimension
  WHERE NOT EXISTS (SELECT 1 FROM existing e WHERE e.dimension = c.dimension AND e.member_name = c.member_name)
),
members AS (SELECT * FROM existing UNION ALL SELECT * FROM new_members),
trimmed AS (
  SELECT
    nullif(trim(ticket_id, ' '), '') AS ticket_id,
    nullif(trim(status, ' '), '') AS status,
    nullif(trim(priority, ' '), '') AS priority,
    nullif(trim(source, ' '), '') AS source,
    nullif(trim(topic, ' '), '') AS topic,
    nullif(trim(agent_group, ' '), '') AS agent_group,
    nullif(trim(agent_name, ' '), '') AS agent_name,
    created_time,
    expected_sla_to_resolve,
    expected_sla_to_first_response,
    first_response_time,
    sla_for_first_response,
    resolution_time,
    sla_for_resolution,
    close_time,
    agent_interactions,
    nullif(trim(survey_results, ' '), '') AS survey_results,
    nullif(trim(product_group, ' '), '') AS product_group,
    nullif(trim(support_level, ' '), '') AS support_level,
    nullif(trim(country, ' '), '') AS country,
    latitude,
    longitude,
    first_response_minutes,
    resolution_minutes,
    response_sla_flag_bool,
    resolution_sla_flag_bool,
    backlog_flag,
    satisfaction_score,
    batch_id,
    extracted_at
  FROM clean_all
),
latest AS (
  SELECT * FROM trimmed WHERE ticket_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY extracted_at DESC NULLS LAST, batch_id DESC NULLS LAST,
    status ASC NULLS FIRST, agent_name ASC NULLS FIRST, priority ASC NULLS FIRST, source ASC NULLS FIRST, topic ASC NULLS FIRST, agent_group ASC NULLS FIRST, created_time ASC NULLS FIRST, expected_sla_to_resolve ASC NULLS FIRST, expected_sla_to_first_response ASC NULLS FIRST, first_response_time ASC NULLS FIRST, sla_for_first_response ASC NULLS FIRST, resolution_time ASC NULLS FIRST, sla_for_resolution ASC NULLS FIRST, close_time ASC NULLS FIRST, agent_interactions ASC NULLS FIRST, survey_results ASC NULLS FIRST, product_group ASC NULLS FIRST, support_level ASC NULLS FIRST, country ASC NULLS FIRST, latitude ASC NULLS FIRST, longitude ASC NULLS FIRST, satisfaction_score ASC NULLS FIRST) = 1
),
fact AS (
  SELECT f.ticket_id, m_priority.member_id AS priority_id, m_status.member_id AS status_id, m_agent_group.member_id AS agent_group_id, m_topic.member_id AS topic_id, m_country.member_id AS country_id, m_support_level.member_id AS support_level_id,
    f.source, f.agent_name, f.product_group, f.created_time, f.first_response_time, f.resolution_time, f.close_time,
    f.expected_sla_to_first_response AS expected_sla_first_response, f.expected_sla_to_resolve AS expected_sla_resolution,
    f.first_response_minutes, f.resolution_minutes, f.response_sla_flag_bool, f.resolution_sla_flag_bool,
    f.backlog_flag, f.satisfaction_score, f.agent_interactions, f.survey_results, f.latitude, f.longitude
  FROM (SELECT * FROM latest WHERE created_time IS NOT NULL AND priority IS NOT NULL AND status IS NOT NULL AND agent_group IS NOT NULL AND topic IS NOT NULL AND country IS NOT NULL AND support_level IS NOT NULL) f
  JOIN members m_priority ON m_priority.dimension = 'priority' AND m_priority.member_name = f.priority
  JOIN members m_status ON m_status.dimension = 'status' AND m_status.member_name = f.status
  JOIN members m_agent_group ON m_agent_group.dimension = 'agent_group' AND m_agent_group.member_name = f.agent_group
  JOIN members m_topic ON m_topic.dimension = 'topic' AND m_topic.member_name = f.topic
  JOIN members m_country ON m_country.dimension = 'country' AND m_country.member_name = f.country
  JOIN members m_support_level ON m_support_level.dimension = 'support_level' AND m_support_level.member_name = f.support_level
),
named AS (
  SELECT f.*, m_priority.member_name AS priority_name, m_status.member_name AS status_name,
    m_agent_group.member_name AS agent_group_name, m_topic.member_name AS topic_name,
    m_country.member_name AS country_name, m_support_level.member_name AS support_level_name
  FROM fact f
  JOIN members m_priority ON m_priority.dimension = 'priority' AND m_priority.member_id = f.priority_id
  JOIN members m_status ON m_status.dimension = 'status' AND m_status.member_id = f.status_id
  JOIN members m_agent_group ON m_agent_group.dimension = 'agent_group' AND m_agent_group.member_id = f.agent_group_id
  JOIN members m_topic ON m_topic.dimension = 'topic' AND m_topic.member_id = f.topic_id
  JOIN members m_country ON m_country.dimension = 'country' AND m_country.member_id = f.country_id
  JOIN members m_support_level ON m_support_level.dimension = 'support_level' AND m_support_level.member_id = f.support_level_id
)
