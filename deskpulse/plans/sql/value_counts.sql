-- value_counts: reference query over the views of ticket_warehouse.sql.
SELECT column_name, value, tickets
  FROM (SELECT column_name, value, count(*) AS tickets, row_number() OVER (PARTITION BY column_name
  ORDER BY count(*) DESC, value) AS rn
  FROM (UNPIVOT (SELECT status, priority, survey_results, agent_group
  FROM ticket_export) ON status, priority, survey_results, agent_group INTO NAME column_name VALUE value)
  WHERE value NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')
  GROUP BY 1, 2)
  WHERE column_name <> 'agent_group' OR rn <= 10
  ORDER BY column_name, tickets DESC, value
