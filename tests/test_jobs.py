"""Writing jobs: resumable snapshot merge, idempotent ingest, CSV round trip, streams and the load."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from compare import diff_rows
from deskpulse.operators.cleaning import CLEAN_COLUMNS, QualityGateError
from deskpulse.plans import load_jobs, snapshots, status_ingest
from deskpulse.plans.warehouse import TicketWarehouse
from deskpulse.session import materialize
from deskpulse.sources import tables
from deskpulse.sources.csv_staging import read_staging, write_clean_csv
from deskpulse.sources.tables import STATUS_LOG_SCHEMA
from deskpulse.streaming import status_streams


def rows_of(df, order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def test_snapshot_merge_resumes_and_ignores_reprocessing(spark, odd_dir, scratch):
    raw = tables.read_ticket_export(spark, odd_dir)
    one_shot = snapshots.merge_ticket_snapshots(spark, raw, os.path.join(scratch, "a"))
    state = os.path.join(scratch, "b")
    snapshots.merge_ticket_snapshots(spark, raw, state, max_batches=3)
    snapshots.merge_ticket_snapshots(spark, raw, state, max_batches=10)
    resumed = snapshots.merge_ticket_snapshots(spark, raw, state)
    again = snapshots.merge_ticket_snapshots(spark, raw, state)
    expected = rows_of(one_shot, ["ticket_id"])
    assert rows_of(resumed, ["ticket_id"]) == expected
    assert rows_of(again, ["ticket_id"]) == expected
    assert one_shot.where(F.col("ticket_id").isNull() | (F.col("ticket_id") == "")).count() == 0
    assert one_shot.groupBy("ticket_id").count().where("count > 1").count() == 0


def test_snapshot_merge_matches_a_direct_computation(spark, odd_dir, scratch):
    raw = tables.read_ticket_export(spark, odd_dir)
    merged = snapshots.merge_ticket_snapshots(spark, raw, scratch)
    key = F.btrim("ticket_id", F.lit(" "))
    valid = raw.where(key != "").withColumn("ticket_id", key)
    versions = valid.dropDuplicates().groupBy("ticket_id").count()
    got = {r.ticket_id: r.versions for r in merged.select("ticket_id", "versions").collect()}
    want = {r.ticket_id: r["count"] for r in versions.collect()}
    assert got == want
    latest = valid.groupBy("ticket_id").agg(F.max("extracted_at").alias("m"))
    chosen = merged.join(latest, "ticket_id").where(F.col("extracted_at") != F.col("m"))
    assert chosen.count() == 0


def test_status_ingest_is_idempotent_and_deduplicated(spark, odd_dir, scratch):
    log = tables.read_status_log(spark, odd_dir)
    export = tables.read_ticket_export(spark, odd_dir)
    status_ingest.ingest_status_log(spark, log, export, scratch)
    first = status_ingest.read_events(spark, scratch)
    n = first.count()
    assert first.select("event_id").distinct().count() == n
    # Replaying part of the log (a resumed run) adds nothing.
    status_ingest.ingest_status_log(spark, log.where(F.col("event_id") % 2 == 0), export, scratch)
    assert status_ingest.read_events(spark, scratch).count() == n
    quarantine = spark.read.parquet(os.path.join(scratch, "quarantine"))
    assert set(r.reason for r in quarantine.select("reason").distinct().collect()) <= {
        "missing_event_time", "unknown_status"}


def test_first_status_load_writes_no_copies_and_keeps_odd_rows(spark, scratch, monkeypatch):
    # Made-up events: a repeated delivery, one that comes valid and invalid, a blank status and unknown tickets.
    noon = dt.datetime(2025, 3, 1, 12)
    rows = [(1, "T1", 1, noon, " open ", "a", noon, None), (1, "T1", 1, noon, " open ", "a", noon, None),
            (2, "T2", 1, noon, "CLOSED", None, noon, "x"), (2, "T2", 1, None, "CLOSED", None, noon, "x"),
            (3, "T1", 2, noon, None, "a", None, None), (3, "T1", 2, noon, None, "a", None, None), (4, "", 1, noon, "New", "a", noon, None)]
    log = spark.createDataFrame(rows, STATUS_LOG_SCHEMA)
    export = spark.createDataFrame([(" T1 ",), (None,)], "ticket_id string")
    copied = []
    monkeypatch.setattr(status_ingest, "materialize", lambda df, purpose: copied.append(purpose) or materialize(df, purpose))
    # What a first load leaves behind that stopped before it published anything.
    os.makedirs(os.path.join(scratch, "events", ".spark-staging-1"))
    for loads in range(2):
        status_ingest.ingest_status_log(spark, log, export, scratch)
        events = status_ingest.read_events(spark, scratch)
        assert rows_of(events.select("event_id", "status", "is_orphan"), ["event_id"]) == [(1, "Open", False), (2, "Closed", True), (4, "New", True)]
        quarantine = spark.read.parquet(os.path.join(scratch, "quarantine"))
        assert rows_of(quarantine.select("event_id", "reason"), ["event_id"]) == [(2, "missing_event_time"), (3, "unknown_status")]
        assert len(copied) == 4 * loads


def test_staged_csv_reads_back_to_the_clean_rows(spark, odd_dir, scratch):
    clean = TicketWarehouse(spark, odd_dir).clean
    path = os.path.join(scratch, "staged")
    write_clean_csv(clean, path)
    staged = read_staging(spark, path, CLEAN_COLUMNS)
    assert staged.count() == clean.count()
    assert all(t == "string" for _, t in staged.dtypes)
    typed = staged.select(*[F.col(c).cast(t).alias(c) for c, t in clean.dtypes])
    problems = diff_rows(typed.collect(), clean.collect())
    assert not problems, problems


def test_staging_keeps_awkward_text(spark, scratch):
    # Made-up text for the test: quotes, commas, line breaks, edge whitespace and non-Latin script.
    values = ['x "y"', "a,b", "line1\nline2", "  padded\t", "", None, "Zoë 東京 🙂"]
    df = spark.createDataFrame([(v, 1.5, True) for v in values], "t string, d double, b boolean")
    path = os.path.join(scratch, "awkward")
    write_clean_csv(df, path)
    back = read_staging(spark, path, ["t", "d", "b"]).collect()
    assert sorted((r.t is None, r.t or "") for r in back) == sorted((v is None, v or "") for v in values)
    assert {(r.d, r.b) for r in back} == {("1.5", "True")}


def test_cleaning_run_writes_nothing_when_the_gate_fails(spark, odd_dir, scratch):
    target = os.path.join(scratch, "clean")
    with pytest.raises(QualityGateError):
        load_jobs.run_cleaning(spark, odd_dir, target)
    assert not os.path.exists(target)


def test_load_is_rejected_before_writing_on_constraint_violations(spark, odd_dir, scratch):
    target = os.path.join(scratch, "warehouse")
    with pytest.raises(load_jobs.LoadRejected):
        load_jobs.load_warehouse(spark, odd_dir, target)  # odd names are longer than the warehouse allows
    assert not os.path.exists(target)


def test_kpi_refresh_writes_all_result_sets(spark, small_dir, scratch):
    summary = load_jobs.kpi_script_refresh(spark, small_dir, os.path.join(scratch, "kpis")).collect()
    assert len(summary) == 39
    assert all(r.rows >= 1 for r in summary)


def _write_log_batches(spark, log, folder, parts):
    for i, part in enumerate(parts):
        log.where(part).write.mode("overwrite").parquet(os.path.join(folder, f"part={i:02d}"))


def test_current_status_stream_survives_repeats_across_batches_and_restarts(spark, odd_dir, scratch):
    log = tables.read_status_log(spark, odd_dir)
    landing = os.path.join(scratch, "landing")
    # Two files that share repeated deliveries, read one file per micro-batch.
    _write_log_batches(spark, log, landing, [F.col("event_id") % 3 != 0, F.col("event_id") % 3 != 1])
    work = os.path.join(scratch, "work")
    status_streams.run_current_status(spark, landing + "/*", work, max_files_per_trigger=1)
    # A restart with no new files changes nothing.
    result = status_streams.run_current_status(spark, landing + "/*", work, max_files_per_trigger=1)
    batch = status_streams.stream_current_ticket_status(spark, odd_dir)
    assert not diff_rows(result.collect(), batch.collect())


def test_daily_flow_stream_counts_each_event_once(spark, odd_dir, scratch):
    log = tables.read_status_log(spark, odd_dir)
    landing = os.path.join(scratch, "landing")
    _write_log_batches(spark, log, landing, [F.col("logged_at") < F.lit(dt.datetime(2025, 4, 1)),
                                             F.col("logged_at") >= F.lit(dt.datetime(2025, 3, 1))])
    result = status_streams.run_daily_flow(spark, landing + "/*", os.path.join(scratch, "w"), max_files_per_trigger=1)
    once = status_streams.stream_daily_flow_counts(spark, odd_dir)
    assert not diff_rows(result.collect(), once.collect())


def test_hourly_stream_drops_events_behind_the_watermark(spark, scratch):
    landing = os.path.join(scratch, "landing")
    t0 = dt.datetime(2025, 3, 1, 10, 0)

    def event(i, at):
        return (i, f"T{i}", 0, at, "New", None, t0, None)

    files = [
        [event(1, t0), event(2, t0 + dt.timedelta(hours=5))],        # watermark moves to 14:00
        [event(3, t0 + dt.timedelta(hours=5, minutes=30))],           # late rows are now judged against 14:00
        [event(4, t0 + dt.timedelta(minutes=5)), event(5, t0 + dt.timedelta(hours=5, minutes=1))],
        [event(6, t0 + dt.timedelta(hours=10))],                      # closes both earlier hours
    ]
    for i, rows in enumerate(files):
        spark.createDataFrame(rows, STATUS_LOG_SCHEMA).coalesce(1).write.parquet(os.path.join(landing, f"f{i}"))
    hours = status_streams.run_hourly_open(spark, landing + "/*", os.path.join(scratch, "w"), lateness="1 hour",
                                           max_files_per_trigger=1).collect()
    got = {r.hour_start: r.opened for r in hours}
    assert got[t0] == 1  # the 10:05 event came after the watermark passed 11:00 and was dropped
    assert got[t0 + dt.timedelta(hours=5)] == 3
    assert [r.open_tickets for r in hours] == [1, 4]


def test_hourly_stream_without_a_finished_hour_is_empty(spark, scratch):
    at = dt.datetime(2025, 3, 1, 10, 0)
    spark.createDataFrame([(1, "T1", 0, at, "New", None, at, None)], STATUS_LOG_SCHEMA).write.parquet(os.path.join(scratch, "landing", "f0"))
    assert status_streams.run_hourly_open(spark, os.path.join(scratch, "landing") + "/*", os.path.join(scratch, "w")).count() == 0


def test_raw_csv_reader_normalises_headers_and_missing_values(spark, scratch):
    from deskpulse.sources.csv_staging import read_raw_tickets_csv

    path = os.path.join(scratch, "export.csv")
    with open(path, "w", encoding="utf-8") as fh:
        # Made-up export rows for the test.
        fh.write(' Ticket ID ,Status,Agent Name\n')
        fh.write('REQ-1,NA,"x ""y"""\n')
        fh.write('REQ-2,None,\n')
        fh.write('REQ-3, NA ,Zoë\n')
    rows = read_raw_tickets_csv(spark, path).collect()
    assert list(rows[0].asDict()) == ["ticket_id", "status", "agent_name"]
    got = [(r.ticket_id, r.status, r.agent_name) for r in rows]
    assert got == [("REQ-1", None, 'x "y"'), ("REQ-2", None, None), ("REQ-3", " NA ", "Zoë")]


def test_typed_staging_casts_and_counts_bad_text(spark):
    from deskpulse.sources.csv_staging import StagingCastError, check_staging_casts, typed_staging

    stg = spark.createDataFrame([("  ", " Open ", "2.0"), ("3", "Closed", "x"), (None, "New", "1.5")],
                                "agent_interactions string, status string, latitude string")
    typed, failures = typed_staging(stg)
    assert [tuple(r) for r in typed.collect()] == [(None, "Open", 2.0), (3, "Closed", None), (None, "New", 1.5)]
    with pytest.raises(StagingCastError) as err:
        check_staging_casts(failures)
    assert err.value.failures == {"latitude": 1}


def test_snapshot_batch_without_valid_rows_still_commits(spark, scratch):
    from tests_support_rows import raw_export_rows

    raw = raw_export_rows(spark, [("T-1", 20250106), ("  ", 20250113), ("T-1", 20250120)])
    merged = snapshots.merge_ticket_snapshots(spark, raw, scratch)
    assert [(r.ticket_id, r.batch_id, r.versions) for r in merged.collect()] == [("T-1", 20250120, 2)]
    assert snapshots.merged_batches(spark, scratch) == {20250106, 20250113, 20250120}
    assert [r.ticket_id for r in snapshots.quarantined_rows(spark, scratch).collect()] == ["  "]


def test_ingest_keeps_stored_events_when_new_rows_have_another_column(spark, odd_dir, scratch):
    path = os.path.join(scratch, "events")
    old = spark.createDataFrame([(1, "2025-01-06"), (2, "2025-01-06")], "event_id long, event_date string")
    status_ingest._merge_partitions(spark, old, path, "event_date", ["event_id"])
    new = spark.createDataFrame([(3, "x", "2025-01-06")], "event_id long, note string, event_date string")
    status_ingest._merge_partitions(spark, new, path, "event_date", ["event_id"])
    assert {r.event_id for r in spark.read.option("mergeSchema", "true").parquet(path).collect()} == {1, 2, 3}


def test_staged_times_do_not_depend_on_the_session_zone(spark, scratch):
    # 02:30 does not exist on this day in New York, but a wall clock elsewhere shows it.
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows = spark.sql("select timestamp_ntz'2025-03-09 02:30:00' as t")
        write_clean_csv(rows, os.path.join(scratch, "times"))
        assert read_staging(spark, os.path.join(scratch, "times"), ["t"]).first().t == "2025-03-09 02:30:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_a_second_load_keeps_every_member_id(spark, small_dir, scratch):
    from deskpulse.functions.text import null_if_missing
    from deskpulse.plans.warehouse import LoadedWarehouse

    def load(topic):
        warehouse = TicketWarehouse(spark, small_dir)
        short = F.when(F.length(null_if_missing("agent_name")) <= 100, F.col("agent_name")).otherwise("somebody")
        renamed = F.when(F.crc32("ticket_id") % 10 == 0, topic).otherwise(F.col("topic"))
        warehouse.raw = warehouse.raw.withColumn("agent_name", short).withColumn("topic", renamed)
        load_jobs.load_warehouse(spark, small_dir, scratch, warehouse)
        return {(r.dimension, r.member_name): r.member_id for r in LoadedWarehouse(spark, scratch).members.collect()}

    first, second = load("Zeta"), load("Alpha")
    assert ("topic", "Zeta") in first and ("topic", "Alpha") in second
    assert first.items() <= second.items() and len(set(second.values())) > 1
