-- kpi_snapshot: reference query over the views of ticket_warehouse.sql.
SELECT count(*) AS tickets_total, quantile_cont(first_response_minutes, 0.5) AS first_response_median_min, quantile_cont(resolution_minutes, 0.5) AS resolution_median_min, count_if(backlog_flag) AS backlog_open_tickets, avg(satisfaction_score) AS satisfaction_avg_score, CASE WHEN count(*) > 0 THEN count_if(response_sla_met_recalc) / count(*) END AS response_sla_rate, CASE WHEN count(*) > 0 THEN count_if(resolution_sla_met_recalc) / count(*) END AS resolution_sla_rate
  FROM clean
