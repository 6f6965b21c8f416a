-- sla_match_distribution: reference query over the views of ticket_warehouse.sql.
SELECT sla, matches, count(*) AS tickets
  FROM (SELECT 'response' AS sla, response_sla_met_recalc = response_sla_flag_bool AS matches
  FROM clean
  UNION ALL SELECT 'resolution', resolution_sla_met_recalc = resolution_sla_flag_bool
  FROM clean)
  GROUP BY 1, 2
  ORDER BY 1, 2
