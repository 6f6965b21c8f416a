-- null_counts: reference query over the views of ticket_warehouse.sql.
SELECT column_name, null_count
  FROM (SELECT 'ticket_id' AS column_name, count_if(ticket_id IS NULL OR ticket_id IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS null_count
  FROM ticket_export
  UNION ALL SELECT 'status' AS column_name, count_if(status IS NULL OR status IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS null_count
  FROM ticket_export
  UNION ALL SELECT 'priority' AS column_name, count_if(priority IS NULL OR priority IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS null_count
  FROM ticket_export
  UNION ALL SELECT 'source' AS column_name, count_if(source IS NULL OR source IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS null_count
  FROM ticket_export
  UNION ALL SELECT 'topic' AS column_name, count_if(topic IS NULL OR topic IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS null_count
  FROM ticket_export
  UNION ALL SELECT 'agent_group' AS column_name, count_if(agent_group IS NULL OR agent_group IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS null_count
  FROM ticket_export
  UNION ALL SELECT 'agent_name' AS column_name, count_if(agent_name IS NULL OR agent_name IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS null_count
  FROM ticket_export
  UNION ALL SELECT 'created_time' AS column_name, count_if(created_time IS NULL OR created_time IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS null_count
  FROM ticket_export
  UNION ALL SELECT 'expected_sla_to_resolve' AS column_name, count_if(expected_sla_to_resolve IS NULL OR expected_sla_to_resolve IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS null_count
  FROM ticket_export
  UNION ALL SELECT 'expected_sla_to_first_response' AS column_name, count_if(expected_sla_to_first_response IS NULL OR expected_sla_to_first_response IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS null_count
  FROM ticket_export
  UNION ALL SELECT 'first_response_time' AS column_name, count_if(first_response_time IS NULL OR first_response_time IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS null_count
  FROM ticket_export
  UNION ALL SELECT 'sla_for_first_response' AS column_name, count_if(sla_for_first_response IS NULL OR sla_for_first_response IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS null_count
  FROM ticket_export
  UNION ALL SELECT 'resolution_time' AS column_name, count_if(resolution_time IS NULL OR resolution_time IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS null_count
  FROM ticket_export
  UNION ALL SELECT 'sla_for_resolution' AS column_name, count_if(sla_for_resolution IS NULL OR sla_for_resolution IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS null_count
  FROM ticket_export
  UNION ALL SELECT 'close_time' AS column_name, count_if(close_time IS NULL OR close_time IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS null_count
  FROM ticket_export
  UNION ALL SELECT 'agent_interactions' AS column_name, count_if(agent_interactions IS NULL OR agent_interactions IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS null_count
  FROM ticket_export
  UNION ALL SELECT 'survey_results' AS column_name, count_if(survey_results IS NULL OR survey_results IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS null_count
  FROM ticket_export
  UNION ALL SELECT 'product_group' AS column_name, count_if(product_group IS NULL OR product_group IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS null_count
  FROM ticket_export
  UNION ALL SELECT 'support_level' AS column_name, count_if(support_level IS NULL OR support_level IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS null_count
  FROM ticket_export
  UNION ALL SELECT 'country' AS column_name, count_if(country IS NULL OR country IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS null_count
  FROM ticket_export
  UNION ALL SELECT 'latitude' AS column_name, count_if(latitude IS NULL OR latitude IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS null_count
  FROM ticket_export
  UNION ALL SELECT 'longitude' AS column_name, count_if(longitude IS NULL OR longitude IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS null_count
  FROM ticket_export
  UNION ALL SELECT 'batch_id', count_if(batch_id IS NULL)
  FROM ticket_export
  UNION ALL SELECT 'extracted_at', count_if(extracted_at IS NULL)
  FROM ticket_export)
  ORDER BY null_count DESC, column_name
