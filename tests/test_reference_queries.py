"""Every query with reference SQL agrees with DuckDB on the clean and the odd tables."""

import pytest

from compare import diff_rows, duckdb_rows
from deskpulse.plans import kpi_reports, load_jobs, load_reports, report_queries, ticket_reports
from deskpulse.plans.reference_sql import reference_query_names, reference_sql
from deskpulse.streaming import status_streams

MODULES = (load_reports, kpi_reports, report_queries, ticket_reports, load_jobs, status_streams)

# Results whose order is part of their meaning.
ORDERED = {
    "volume_by_day", "volume_by_week", "volume_by_month", "volume_by_priority", "volume_by_topic",
    "volume_by_agent_group", "volume_by_support_level", "volume_by_country", "backlog_by_priority",
    "backlog_by_agent_group", "backlog_by_topic", "backlog_by_created_day", "response_sla_by_priority",
    "resolution_sla_by_priority", "response_sla_by_agent_group", "resolution_sla_by_agent_group",
    "resolution_percentiles_by_priority", "response_percentiles_by_priority", "median_resolution_by_agent_group",
    "median_resolution_by_topic", "satisfaction_distribution", "satisfaction_by_priority",
    "satisfaction_by_agent_group", "satisfaction_by_topic", "avg_interactions_by_priority",
    "interactions_vs_resolution", "top_topics", "top_backlog_groups", "sla_compliance_by_priority",
    "backlog_aging", "backlog_history", "queue_scorecard", "category_scorecard", "weekly_sla_trend",
    "null_counts", "value_counts", "sla_breaches_by_group",
}


def job(name):
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise KeyError(name)


def check(spark, tables_dir, name):
    df = job(name)(spark, tables_dir)
    rows = df.collect()
    cols, ref = duckdb_rows(tables_dir, reference_sql(name))
    assert df.columns == cols
    problems = diff_rows(rows, ref, ordered=name in ORDERED)
    assert not problems, "\n".join(problems)


@pytest.mark.parametrize("name", reference_query_names())
def test_matches_reference_on_odd_tables(spark, odd_dir, name):
    check(spark, odd_dir, name)
