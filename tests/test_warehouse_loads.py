"""Repeated warehouse loads: stops at any write, resumed runs, whole-extract loads."""

import pytest
from pyspark.sql import functions as F

from compare import diff_rows
from deskpulse.operators.cleaning import clean_tickets
from deskpulse.plans import load_jobs, warehouse_loads
from deskpulse.plans.warehouse import LoadedWarehouse, TicketWarehouse
from deskpulse.sources import tables
from tests_support_rows import raw_export_rows


@pytest.fixture(scope="module")
def batches(spark):
    """Made-up extracts of three batches; the second names a topic that sorts before the first one's."""
    raw = raw_export_rows(spark, [("T-1", 20250106), ("T-2", 20250106), ("T-2", 20250113), ("T-3", 20250113), ("T-1", 20250120)])
    topic = F.when(F.col("batch_id") == 20250113, "alpha").otherwise("zeta")
    return clean_tickets(raw.withColumn("topic", topic).withColumn("created_time", F.lit("2025-01-02 10:00:00")), keep=("batch_id", "extracted_at"))


@pytest.fixture(scope="module")
def first_members(spark):
    return spark.createDataFrame([("topic", 7, "old topic")], "dimension string, member_id int, member_name string")


def state(spark, target):
    loaded = LoadedWarehouse(spark, target)
    return sorted(map(tuple, loaded.members.collect())), sorted(map(tuple, loaded.fact.select("ticket_id", "topic_id").collect()))


def test_members_keep_their_ids_and_order_of_arrival(spark, batches, first_members, scratch):
    loads = warehouse_loads.load_batches(spark, batches, first_members, scratch)
    assert [x.label for x in loads] == ["20250106", "20250113", "20250120"]
    found = {r.member_name: (r.member_id, r.first_batch_id, r.tickets) for r in warehouse_loads.members_in_use(spark, loads[-1].folder).where("dimension = 'topic'").collect()}
    assert found == {"old topic": (7, None, 0), "zeta": (8, 20250106, 1), "alpha": (9, 20250113, 2)}
    before = state(spark, scratch)
    assert warehouse_loads.load_batches(spark, batches, first_members, scratch) == loads and state(spark, scratch) == before


def test_a_stop_at_any_write_leaves_the_last_load_readable(spark, batches, first_members, scratch, monkeypatch):
    first = batches.where("batch_id = 20250106")
    warehouse_loads.load_batches(spark, first, first_members, scratch)
    before = state(spark, scratch)
    write, mark = warehouse_loads.write_table, warehouse_loads.create_marker

    def stop(*_):
        raise OSError("made up for the test")

    for name in ("dim_priority", "dim_support_level", "fact_ticket", "daily_figures"):
        monkeypatch.setattr(warehouse_loads, "write_table", lambda table, path, name=name: stop() if path.endswith(name) else write(table, path))
        with pytest.raises(OSError):
            warehouse_loads.load_batches(spark, batches, first_members, scratch)
        assert state(spark, scratch) == before
    monkeypatch.setattr(warehouse_loads, "write_table", write)
    monkeypatch.setattr(warehouse_loads, "create_marker", stop)
    with pytest.raises(OSError):
        warehouse_loads.load_batches(spark, batches, first_members, scratch)
    assert state(spark, scratch) == before
    monkeypatch.setattr(warehouse_loads, "create_marker", mark)
    warehouse_loads.load_batches(spark, batches, first_members, scratch)
    warehouse_loads.load_batches(spark, batches, first_members, f"{scratch}/in-one-go")
    assert state(spark, scratch) == state(spark, f"{scratch}/in-one-go")


def test_restatements_add_up_to_the_last_fact(spark, odd_dir, scratch):
    loads = warehouse_loads.load_batches(spark, TicketWarehouse(spark, odd_dir).clean_with_batch, tables.read_dimension_members(spark, odd_dir), scratch, check=False)
    changed = warehouse_loads.restated_figures(spark, loads).groupBy("metric").agg(F.sum(F.col("new_value") - F.col("old_value")).alias("all"))
    fact = LoadedWarehouse(spark, scratch).fact
    want = [("tickets", fact.count()), ("backlog_tickets", fact.where("backlog_flag").count()), ("resolution_sla_met", fact.where("resolution_sla_flag_bool").count())]
    assert not diff_rows(changed.collect(), want)


def test_daily_figures_of_a_load_do_not_read_all_tickets_again(spark, batches, first_members, scratch, monkeypatch):
    write, read = warehouse_loads.write_table, []

    def record(table, path):
        if path.endswith("daily_figures"):
            read.append(table.inputFiles())
        write(table, path)

    monkeypatch.setattr(warehouse_loads, "write_table", record)
    loads = warehouse_loads.load_batches(spark, batches, first_members, scratch)
    assert len(read) == 3 and all("/load-days-" in file for files in read for file in files)
    tickets = [spark.read.parquet(f"{x.folder}/daily_figures").where("metric = 'tickets'").agg(F.sum("value")).first()[0] for x in loads]
    assert tickets == [2, 3, 3]


def test_whole_extract_and_batch_loads_do_not_mix(spark, batches, first_members, scratch):
    warehouse_loads.write_load(spark, scratch, "full", {"fact_ticket": batches})
    with pytest.raises(ValueError):
        warehouse_loads.load_batches(spark, batches, first_members, scratch)


def test_a_clean_extract_is_written(spark, scratch):
    # Made-up rows without any fault, so the cleaning gate lets them pass.
    good = raw_export_rows(spark, [("T-1", 20250106), ("T-2", 20250106)])
    times = {"created_time": "08:00", "first_response_time": "09:00", "resolution_time": "10:00", "close_time": "11:00",
             "expected_sla_to_first_response": "09:30", "expected_sla_to_resolve": "12:00"}
    good = good.withColumns({c: F.lit(f"2025-01-02 {t}") for c, t in times.items()}).withColumns(
        {"survey_results": F.lit("Neutral"), "sla_for_first_response": F.lit("Met"), "sla_for_resolution": F.lit("Met")})
    good.write.parquet(f"{scratch}/ticket_export.parquet")
    load_jobs.run_cleaning(spark, scratch, f"{scratch}/clean")
    assert {r.ticket_id: r.resolution_minutes for r in spark.read.parquet(f"{scratch}/clean").collect()} == {"T-1": 120.0, "T-2": 120.0}
