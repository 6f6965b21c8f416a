"""Operators on small inputs built here, including the odd cases the gate must catch."""

import datetime as dt
import random

from pyspark.sql import functions as F

from deskpulse.functions.rules import RAW_TEXT_COLUMNS
from deskpulse.operators import history, kpis, lifecycle
from deskpulse.operators.cleaning import QualityGateError, clean_tickets, enforce_quality_gate, quality_gate_report
from deskpulse.operators.dimensions import candidate_members, upsert_members
from deskpulse.operators.fact import backlog_details, build_fact, build_named_fact, latest_ticket_rows
from deskpulse.sources.tables import DIMENSION_MEMBERS_SCHEMA, TICKET_EXPORT_SCHEMA

GOOD = {
    "ticket_id": "REQ-1", "status": "Open", "priority": "High", "source": "Email", "topic": "Password Reset",
    "agent_group": "Front Line", "agent_name": "Agent A", "created_time": "2025-03-01 10:00:00",
    "expected_sla_to_resolve": "2025-03-04 10:00:00", "expected_sla_to_first_response": "2025-03-01 18:00:00",
    "first_response_time": "2025-03-01 10:30:00", "sla_for_first_response": "Met",
    "resolution_time": "2025-03-02 10:00:00", "sla_for_resolution": "Met", "close_time": "2025-03-02 11:00:00",
    "agent_interactions": "2", "survey_results": "Satisfied", "product_group": "Networking",
    "support_level": "L1", "country": "Egypt", "latitude": "30.1", "longitude": "31.2",
}


def raw_rows(spark, *overrides, batch_id=20250630, extracted_at=dt.datetime(2025, 6, 30, 2, 0)):
    rows = []
    for o in overrides:
        r = dict(GOOD)
        r.update(o)
        rows.append(tuple(r[c] for c in RAW_TEXT_COLUMNS) + (o.get("batch_id", batch_id),
                                                              o.get("extracted_at", extracted_at)))
    return spark.createDataFrame(rows, TICKET_EXPORT_SCHEMA)


def members(spark, rows):
    return spark.createDataFrame(rows, DIMENSION_MEMBERS_SCHEMA)


def gate_counts(clean):
    return {(r.check_name, r.column_name): r.violations for r in quality_gate_report(clean).collect()}


def test_duplicate_ids_count_surplus_rows_with_null_as_one_value(spark):
    raw = raw_rows(spark, {"ticket_id": "a"}, {"ticket_id": "a"}, {"ticket_id": "a"},
                   {"ticket_id": None}, {"ticket_id": None})
    assert gate_counts(clean_tickets(raw))[("duplicate_id", "ticket_id")] == 3


def test_gate_counts_each_check_and_raises_with_all_counts(spark):
    raw = raw_rows(
        spark,
        {"ticket_id": "1"},
        {"ticket_id": "2", "first_response_time": "2025-03-01 09:55:00"},  # answered before creation
        {"ticket_id": "3", "close_time": None, "first_response_time": "2025-03-01 09:00:00"},
        {"ticket_id": "4", "survey_results": "Satisfied "},  # trailing space: not a known answer
        {"ticket_id": "5", "sla_for_first_response": "met"},
        {"ticket_id": "6", "created_time": "TBD"},
    )
    counts = gate_counts(clean_tickets(raw))
    assert counts[("chronology", "first_response_time")] == 2
    assert counts[("negative_duration", "first_response_minutes")] == 2
    assert counts[("chronology", "close_time")] == 0  # NULL close time is not counted
    assert counts[("missing_timestamp", "close_time")] == 1
    assert counts[("unmapped_survey", "satisfaction_score")] == 1
    assert counts[("sla_mismatch", "response")] == 1  # "met" is not "Met"
    assert counts[("missing_timestamp", "created_time")] == 1
    assert len(counts) == 15
    try:
        enforce_quality_gate(quality_gate_report(clean_tickets(raw)))
        raise AssertionError("gate should fail")
    except QualityGateError as err:
        assert len(err.failures) >= 5


def test_flags_and_scores(spark):
    raw = raw_rows(spark, {"status": " Open ", "sla_for_first_response": "\tMet ", "survey_results": "Neutral"},
                   {"status": "Pending", "sla_for_first_response": None, "survey_results": "NA"},
                   {"status": "closed", "resolution_time": "2025-03-04 10:00:00", "survey_results": "nan"})
    rows = clean_tickets(raw).select("backlog_flag", "response_sla_flag_bool", "satisfaction_score",
                                     "resolution_sla_met_recalc").collect()
    assert [r.backlog_flag for r in rows] == [True, False, False]
    assert [r.response_sla_flag_bool for r in rows] == [True, False, True]
    assert [r.satisfaction_score for r in rows] == [2, None, None]
    assert rows[2].resolution_sla_met_recalc is True  # on the deadline counts as met


def test_dimension_reload_adds_only_new_names_and_is_idempotent(spark):
    existing = members(spark, [("priority", 1, "High"), ("priority", 2, "Low"), ("priority", 2, "Low")])
    clean = clean_tickets(raw_rows(spark, {"priority": "Critical"}, {"priority": " Low "}, {"priority": "low"}))
    cands = candidate_members(clean).where("dimension = 'priority'")
    once = upsert_members(existing, cands)
    got = sorted((r.member_id, r.member_name) for r in once.collect())
    assert got == [(1, "High"), (2, "Low"), (3, "Critical"), (4, "low")]
    twice = upsert_members(once, cands)
    assert sorted((r.member_id, r.member_name) for r in twice.collect()) == got


def test_latest_row_wins_and_ticket_ids_are_space_trimmed(spark):
    raw = raw_rows(spark,
                   {"ticket_id": "T-1", "status": "New", "batch_id": 20250106,
                    "extracted_at": dt.datetime(2025, 1, 6, 2, 0)},
                   {"ticket_id": " T-1 ", "status": "Closed"},
                   {"ticket_id": "T-1", "status": "Open"},
                   {"ticket_id": "  "})
    latest = latest_ticket_rows(clean_tickets(raw, keep=("batch_id", "extracted_at"))).collect()
    assert [(r.ticket_id, r.status) for r in latest] == [("T-1", "Closed")]


def test_backlog_is_the_same_when_other_rows_lose_their_details(spark):
    # Made-up extracts of few tickets with few values, so that many rows of a ticket tie on several columns.
    random.seed(5)
    values = {"status": ["Open", "Open ", "\tOpen", "New", "Closed", "closed", "", None], "agent_name": ["Ann", "Ben", None],
              "agent_group": ["Desk", "Field", "NULL"], "country": ["Chile", "Peru", None], "latitude": ["1", "2", None],
              "created_time": ["2025-06-01 10:00", "2025-06-02 10:00", "never"], "extracted_at": [dt.datetime(2025, 6, 30), None]}
    ids = [None, "", *[f"{left}T{k}{right}" for k in range(100) for left, right in ("  ", ("", ""))]]
    raw = raw_rows(spark, *[{"ticket_id": random.choice(ids)} | {c: random.choice(v) for c, v in values.items()} for _ in range(900)])
    clean = clean_tickets(raw, keep=("batch_id", "extracted_at"))
    whole = build_named_fact(clean).where("backlog_flag").collect()
    assert sorted(map(repr, build_named_fact(backlog_details(clean)).collect())) == sorted(map(repr, whole)) and whole


def test_fact_swaps_names_for_ids_and_drops_incomplete_tickets(spark):
    raw = raw_rows(spark, {"ticket_id": "A"}, {"ticket_id": "B", "country": "NULL"},
                   {"ticket_id": "C", "created_time": "bad"})
    clean = clean_tickets(raw, keep=("batch_id", "extracted_at"))
    existing = members(spark, [("priority", 7, "High")])
    m = upsert_members(existing, candidate_members(clean))
    fact = build_fact(clean, m).collect()
    assert [r.ticket_id for r in fact] == ["A"]
    assert fact[0].priority_id == 7


def test_empty_input_gives_zero_counts_and_null_rates(spark):
    fact = spark.createDataFrame([], "ticket_id string, backlog_flag boolean, response_sla_flag_bool boolean, "
                                     "resolution_minutes double, satisfaction_score int, agent_interactions int, "
                                     "created_time timestamp_ntz")
    assert kpis.fact_row_count(fact).first().asDict() == {"fact_ticket_rows": 0, "total_tickets": 0}
    assert kpis.backlog_count(fact).first().backlog_tickets == 0
    assert kpis.sla_rate(fact, "response").first()[0] is None
    assert kpis.median_minutes(fact, "resolution_minutes").first()[0] is None
    assert kpis.satisfaction_rate(fact).first()[0] is None
    assert kpis.avg_interactions(fact).first()[0] is None
    assert kpis.volume_by_period(fact, "day").count() == 0
    assert [r.backlog_tickets for r in lifecycle.backlog_aging(fact, dt.date(2025, 6, 30)).collect()] == [0] * 5


def test_age_bucket_edges(spark):
    as_of = dt.date(2025, 6, 30)
    ages = [2, 3, 7, 8, 14, 15, 30, 31]
    fact = spark.createDataFrame(
        [(True, dt.datetime.combine(as_of - dt.timedelta(days=a), dt.time(12))) for a in ages]
        + [(True, dt.datetime(2025, 7, 1, 9))],  # created after the reporting date: left out
        "backlog_flag boolean, created_time timestamp_ntz")
    got = {r.age_bucket: r.backlog_tickets for r in lifecycle.backlog_aging(fact, as_of).collect()}
    assert got == {"0-2": 1, "3-7": 2, "8-14": 2, "15-30": 2, "over 30": 1}


def test_top_k_keeps_name_order_on_ties(spark):
    m = members(spark, [("topic", i, n) for i, n in enumerate(["d", "c", "b", "a"], start=1)])
    fact = spark.createDataFrame([(1,), (2,), (3,), (4,), (4,)], "topic_id int")
    got = [(r.topic_name, r.tickets) for r in kpis.volume_by_dimension(fact, m, "topic", top=3).collect()]
    assert got == [("a", 2), ("b", 1), ("c", 1)]


def test_group_counts_sum_to_total_and_aging_sums_to_backlog(spark, small_dir):
    from deskpulse.plans.warehouse import TicketWarehouse

    wh = TicketWarehouse(spark, small_dir)
    total = kpis.fact_row_count(wh.fact).first().total_tickets
    by_topic = kpis.volume_by_dimension(wh.fact, wh.members, "topic").agg(F.sum("tickets")).first()[0]
    assert by_topic == total
    backlog = kpis.backlog_count(wh.fact).first().backlog_tickets
    aged = lifecycle.backlog_aging(wh.fact, dt.date(2030, 1, 1)).agg(F.sum("backlog_tickets")).first()[0]
    assert aged == backlog
    history = lifecycle.backlog_history(wh.fact, wh.members).collect()
    assert history[-1].backlog == sum(r.opened - r.resolved for r in history)


def test_duration_summary_keeps_both_rows_without_data(spark):
    from deskpulse.operators.profiling import duration_summary

    empty = spark.createDataFrame([], "first_response_minutes double, resolution_minutes double")
    rows = {r.column_name: r for r in duration_summary(empty).collect()}
    assert set(rows) == {"first_response_minutes", "resolution_minutes"}
    assert all(r["count"] == 0 and r.p50 is None and r.std is None for r in rows.values())


def test_backlog_from_history_counts_end_of_day_status(spark):
    from deskpulse.operators.history import backlog_by_day_from_history
    from deskpulse.sources.tables import STATUS_LOG_SCHEMA

    d = dt.datetime
    events = [
        (1, "A", 0, d(2025, 3, 1, 9), "New", None, d(2025, 3, 1, 9), None),
        (2, "A", 1, d(2025, 3, 2, 0, 0), "Resolved", None, d(2025, 3, 2), None),  # exactly at midnight
        (3, "B", 0, d(2025, 3, 1, 10), "Open", None, d(2025, 3, 1, 10), None),
        (3, "B", 0, d(2025, 3, 1, 10), "Open", None, d(2025, 3, 1, 10), None),  # repeated delivery
        (4, "B", 1, d(2025, 3, 3, 8), " closed ", None, d(2025, 3, 3, 8), None),
        (5, "C", 0, d(2025, 3, 3, 23, 59), "New", None, d(2025, 3, 4), None),
    ]
    got = {r.day: r.backlog_tickets for r in backlog_by_day_from_history(
        spark.createDataFrame(events, STATUS_LOG_SCHEMA)).collect()}
    assert got == {dt.date(2025, 3, 1): 2, dt.date(2025, 3, 2): 1, dt.date(2025, 3, 3): 1}


def test_a_longer_status_log_is_dealt_to_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(history, "TASK_EVENTS", 10)
    log = spark.range(400).selectExpr("id as event_id", "concat('T', id % 200) as ticket_id", "timestamp_ntz'2025-01-01' as event_time")
    events = history.unique_events_by_ticket(log.union(log))
    assert events.count() == 400 and events.rdd.getNumPartitions() == 80


def test_tickets_per_status_are_counted_where_a_tickets_events_lie(spark):
    rows = [(1, "A", 0, "New"), (2, "A", 1, "Open"), (3, "A", 2, "New"), (4, "A", 3, "Open"), (5, "B", 0, "New"), (6, "B", 1, "Open"), (7, None, 0, "New"), (8, None, 1, "Open")]
    log = spark.createDataFrame(rows, "event_id long, ticket_id string, seq int, status string").withColumn("event_time", F.expr("timestamp_ntz'2025-01-01' + make_interval(0, 0, 0, 0, seq)"))
    times, moves = history.time_in_status(log), history.transition_matrix(log)
    assert [(r.status, r.stays, r.tickets, r.total_minutes) for r in times.collect()] == [("New", 4, 2, 240.0), ("Open", 1, 1, 60.0)]
    assert [(r.from_status, r.to_status, r.transitions, r.tickets) for r in moves.collect()] == [("New", "Open", 4, 2), ("Open", "New", 1, 1)]
    # No table of all tickets and statuses is left to be held by a fixed number of tasks.
    for found in (times, moves):
        assert "ticket_id" not in found._jdf.queryExecution().toString()
