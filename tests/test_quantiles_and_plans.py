"""Distributed exact percentiles against a brute-force computation, and the shape of key plans."""

import math
import random

import pytest
from pyspark.sql import functions as F

from deskpulse.operators.quantiles import exact_percentiles
from deskpulse.plans import kpi_reports, report_queries
from deskpulse.plans.warehouse import TicketWarehouse


def brute_force(values, q):
    xs = sorted(v for v in values if v is not None)
    if not xs:
        return None
    pos = q * (len(xs) - 1)
    lo, hi = math.floor(pos), math.ceil(pos)
    return xs[lo] + (pos - lo) * (xs[hi] - xs[lo])


def test_percentiles_on_a_hot_key_match_brute_force(spark):
    rng = random.Random(7)
    rows = []
    for i in range(3000):
        key = "hot" if i % 3 == 0 else (None if i % 97 == 0 else f"k{i % 11}")
        value = None if i % 13 == 0 else float(rng.randint(-50, 400)) / rng.choice([1, 7, 60])
        rows.append((key, value))
    rows += [("hot", 5.0)] * 40 + [("only_null", None)] * 3  # repeats, and a group without values
    df = spark.createDataFrame(rows, "k string, v double")
    qs = (0.0, 0.25, 0.5, 0.9, 1.0)
    names = ["p0", "p25", "p50", "p90", "p100"]
    got = {r.k: [r[n] for n in names] for r in exact_percentiles(df, ["k"], "v", qs, names, partitions=5).collect()}
    groups = {}
    for k, v in rows:
        groups.setdefault(k, []).append(v)
    assert set(got) == set(groups)
    for k, values in groups.items():
        for q, value in zip(qs, got[k]):
            want = brute_force(values, q)
            assert (value is None and want is None) or math.isclose(value, want, rel_tol=1e-12, abs_tol=1e-12), (k, q)
    whole = exact_percentiles(df, [], "v", (0.5,), ["m"]).collect()
    assert len(whole) == 1 and math.isclose(whole[0].m, brute_force([v for _, v in rows], 0.5))


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("report", [kpi_reports.fact_row_count, kpi_reports.volume_by_priority, kpi_reports.sla_compliance_by_priority])
def test_kpi_plan_reads_the_extract_once_without_joins_or_python(spark, small_dir, report):
    plan = plan_text(report(spark, small_dir))
    assert plan.count("FileScan") == 1
    assert "Join" not in plan
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "PythonUDF"):
        assert python_node not in plan


def test_latest_ticket_choice_is_limited_before_the_shuffle(spark, small_dir):
    plan = plan_text(TicketWarehouse(spark, small_dir).fact)
    assert "WindowGroupLimit" in plan


def test_status_history_scan_reads_only_needed_columns(spark, small_dir):
    df = report_queries.reopen_rate(spark, small_dir)
    scans = [line for line in df._jdf.queryExecution().executedPlan().toString().splitlines() if "FileScan" in line]
    assert scans and all("comment" not in line and "changed_by" not in line for line in scans)


def test_fact_from_a_loaded_warehouse_prunes_columns(spark, small_dir, scratch):
    import os

    from deskpulse.plans.warehouse import LoadedWarehouse
    from deskpulse.operators import kpis

    wh = TicketWarehouse(spark, small_dir)
    target = os.path.join(scratch, "warehouse")
    fact = wh.fact.select("ticket_id", "priority_id", "status_id", "agent_group_id", "topic_id", "country_id",
                          "support_level_id", "created_time", "backlog_flag")
    fact.write.parquet(os.path.join(target, "fact_ticket"))
    from deskpulse.operators.dimensions import dimension_table
    for dim in ("priority", "status", "agent_group", "topic", "country", "support_level"):
        dimension_table(wh.members, dim).write.parquet(os.path.join(target, f"dim_{dim}"))
    loaded = LoadedWarehouse(spark, target)
    df = kpis.volume_by_period(loaded.fact.where(F.col("backlog_flag")), "day")
    scans = [line for line in plan_text(df).splitlines() if "FileScan" in line]
    assert scans and all("ticket_id" not in line for line in scans)


def test_results_do_not_depend_on_partitions_or_time_zone(spark, odd_dir):
    from compare import diff_rows

    jobs = (kpi_reports.volume_by_week, kpi_reports.resolution_percentiles_by_priority,
            report_queries.backlog_history, report_queries.time_in_status)
    baseline = [job(spark, odd_dir).collect() for job in jobs]
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        other = [job(spark, odd_dir).collect() for job in jobs]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    for a, b in zip(baseline, other):
        assert not diff_rows(a, b, ordered=True)
