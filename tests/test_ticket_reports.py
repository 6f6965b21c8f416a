"""Ticket versions, past backlogs, positions in hot groups, and slices of the cube."""

import datetime as dt
import random

from pyspark.sql import functions as F

from compare import diff_rows
from deskpulse.operators import cube, profiling, ticket_versions
from deskpulse.operators.cleaning import clean_tickets, quality_gate_report
from deskpulse.operators.positions import with_positions
from deskpulse.operators.worklists import gate_violations
from deskpulse.plans import kpi_reports, ticket_reports
from deskpulse.plans.warehouse import ReportWarehouse
from deskpulse.sources.tables import STATUS_LOG_SCHEMA
from tests_support_rows import raw_export_rows


def test_versions_follow_each_other_and_ignore_repeats(spark):
    # Made-up extracts: a status changes, changes back, and one extract repeats.
    days = [20250106, 20250113, 20250120, 20250127]
    raw = raw_export_rows(spark, [("T-1", d) for d in days + days[:2]])
    raw = raw.withColumn("status", F.when(F.col("batch_id") == days[2], "Closed").otherwise("Open"))
    rows = ticket_versions.ticket_versions(clean_tickets(raw, keep=("batch_id", "extracted_at"))).orderBy("version").collect()
    at = [dt.datetime.strptime(str(d), "%Y%m%d") for d in days]
    assert [(r.version, r.status, r.valid_from, r.valid_to, r.is_current) for r in rows] == [
        (1, "Open", at[0], at[2], False), (2, "Closed", at[2], at[3], False), (3, "Open", at[3], None, True)]


def test_past_weeks_do_not_change_with_later_events(spark, odd_dir):
    history = ticket_reports.ticket_change_history(spark, odd_dir)
    log = spark.read.schema(STATUS_LOG_SCHEMA).parquet(f"{odd_dir}/ticket_status_log.parquet")
    until = dt.datetime(2025, 3, 10)
    early = ticket_versions.weekly_backlog(log.where(F.col("event_time") <= F.lit(until).cast("timestamp_ntz")), history)
    late = ticket_versions.weekly_backlog(log, history).where(F.col("as_of") <= early.agg(F.max("as_of")).first()[0])
    assert early.count() > 50 and not diff_rows(early.collect(), late.collect())


def test_positions_in_a_group_that_holds_most_rows(spark):
    random.seed(2)
    rows = [(random.choice(["hot"] * 8 + ["cold", None]), random.randint(0, 50), k) for k in range(3000)]
    frame = spark.createDataFrame(rows, "team string, due int, id int").repartition(7)
    got = with_positions(frame, "team", [F.col("due").asc(), F.col("id").asc()], "place").collect()
    want = []
    for team in ("hot", "cold", None):
        of_team = sorted((r for r in rows if r[0] == team), key=lambda r: r[1:])
        want += [(*r, k) for k, r in enumerate(of_team, 1)]
    assert not diff_rows(got, want)
    assert with_positions(frame.limit(0), "team", [F.col("id").asc()], "place").count() == 0


def test_slices_of_the_cube_equal_the_reports(spark, small_dir):
    fact = ReportWarehouse(spark, small_dir).shared_fact
    whole = cube.kpi_cube(fact, sketches=True).cache()
    by_priority = cube.slice_cube(whole, ("priority_name",))
    volume = kpi_reports.volume_by_priority(spark, small_dir)
    assert not diff_rows(by_priority.select(volume.columns).collect(), volume.collect())
    assert whole.agg(F.sum("tickets")).first()[0] == fact.count()
    # The sketched median's rank is off by no more than two percent.
    assert by_priority.where("(timed_tickets = 0) <> (median_resolution_minutes is null)").count() == 0
    for r in by_priority.where("timed_tickets > 0").collect():
        ranked = fact.where((F.col("priority_name") == r.priority_name) & F.col("resolution_minutes").isNotNull())
        below = ranked.where(F.col("resolution_minutes") <= r.median_resolution_minutes).count()
        assert abs(below / ranked.count() - 0.5) < 0.02 + 1 / ranked.count()


def test_violations_add_up_to_the_gate(spark, odd_dir):
    raw = ReportWarehouse(spark, odd_dir).raw
    listed = gate_violations(raw).groupBy("check_name", "column_name").agg(F.sum("violations").alias("violations"))
    gate = quality_gate_report(clean_tickets(raw)).where("violations > 0").drop("passed")
    assert not diff_rows(listed.collect(), gate.collect())


def test_a_column_keeps_its_type_despite_a_few_bad_values(spark):
    rows = [(f"2025-01-{k:02d} 10:00", str(k)) for k in range(1, 29)] + [("TBD", "7"), ("TBD", "n/a"), (None, "8")]
    found = {r.column: r for r in profiling.values_catalog(spark.createDataFrame(rows, "at string, number string")).collect()}
    at = found["at"]
    assert (at.dtype, at.min, at.max, at.misfits, at.misfit_values) == ("datetime", "2025-01-01 10:00:00", "2025-01-28 10:00:00", 2, "TBD(2)")
    assert (found["number"].dtype, found["number"].misfits, found["number"].misfit_values) == ("int", 0, None)
