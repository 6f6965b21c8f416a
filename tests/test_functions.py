"""Hand-sized cases for the column expressions."""

import datetime as dt

from pyspark.sql import functions as F

from deskpulse.functions.rates import exact_mean2, exact_mean2_minutes, flag_pct, median, percentiles, round_ratio
from deskpulse.functions.text import canonical_status, null_if_missing, strip_whitespace, trim_to_null
from deskpulse.functions.timecols import (
    instant_wall_clock,
    minutes_between,
    month_start,
    parse_ticket_time,
    wall_clock_instant,
    week_start,
)


def one_col(spark, values, ddl):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_time_parsing_accepts_one_digit_hours_and_rejects_unreal_times(spark):
    cases = {
        "2024-04-01 0:01": dt.datetime(2024, 4, 1, 0, 1),
        "2025-01-10 06:08:09": dt.datetime(2025, 1, 10, 6, 8, 9),
        "2025-02-28 23:59": dt.datetime(2025, 2, 28, 23, 59),
        "2025-02-29 10:00": None,
        "31/02/2025 10:00": None,
        "0000-00-00 00:00:00": None,
        "TBD": None,
        "2025-01-10 24:00": None,
        "2025-01-10 10:00:60": None,
        " 2025-01-10 06:08": None,
        "2025-01-10 06:08\n": None,
        None: None,
    }
    rows = one_col(spark, list(cases), "s string").select("s", parse_ticket_time("s").alias("t")).collect()
    assert {r.s: r.t for r in rows} == cases


def test_canonical_status_strips_each_text_once_more_at_most(spark):
    cases = {" open": "Open", "IN progress\u00a0": "In Progress", "\tOn  Hold ": "on  hold", "": "", "  ": "", None: None}
    frame = one_col(spark, list(cases), "s string").select("s", canonical_status("s", ("Open", "In Progress", "OPEN", "Closed")).alias("c"))
    assert {r.s: r.c for r in frame.collect()} == cases
    assert frame._jdf.queryExecution().analyzed().toString().count("regexp_replace") == 2


def test_minutes_are_signed_and_fractional(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2024, 3, 10, 1, 0), dt.datetime(2024, 3, 10, 4, 0)),
         (dt.datetime(2024, 4, 1, 0, 0), dt.datetime(2024, 4, 1, 0, 1, 30)),
         (dt.datetime(2024, 4, 1, 0, 10), dt.datetime(2024, 4, 1, 0, 0)),
         (None, dt.datetime(2024, 4, 1))],
        "a timestamp_ntz, b timestamp_ntz")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = [r.m for r in df.select(minutes_between("a", "b").alias("m")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == [180.0, 1.5, -10.0, None]


def test_exact_half_rounds_up(spark):
    row = spark.range(1).select(round_ratio(F.lit(23 * 100), F.lit(160)).alias("a"),
                                round_ratio(F.lit(-125), F.lit(1000)).alias("b"),
                                round_ratio(F.lit(5), F.lit(0)).alias("c")).first()
    assert (row.a, row.b, row.c) == (14.38, -0.13, None)


def test_flag_percent_ignores_null_flags(spark):
    df = one_col(spark, [True] * 23 + [False] * 137 + [None] * 5, "f boolean")
    assert df.agg(flag_pct("f").alias("p")).first().p == 14.38


def test_percentiles_interpolate_linearly(spark):
    df = one_col(spark, [1.0, 2.0, 3.0, 10.0, None], "x double")
    row = df.agg(median("x").alias("m"), percentiles("x", (0.5, 0.9)).alias("p")).first()
    assert row.m == 2.5
    assert abs(row.p[1] - 7.9) < 1e-12


def test_exact_means(spark):
    ints = one_col(spark, [1, 2, 2, None], "x int")
    assert ints.agg(exact_mean2("x").alias("m")).first().m == 1.67
    # 5 s and 10 s average 7.5 s = 0.125 min, which rounds up to 0.13 only with exact arithmetic.
    mins = one_col(spark, [5 / 60, 10 / 60], "x double")
    assert mins.agg(exact_mean2_minutes("x").alias("m")).first().m == 0.13


def test_text_cleaning(spark):
    df = one_col(spark, ["NA", "None", "", " NA", "na", "x", None, " Met ", "\tMet ", "met"], "s string")
    rows = df.select("s", null_if_missing("s").alias("n"), strip_whitespace("s").alias("t"),
                     trim_to_null("s").alias("u")).collect()
    got = {r.s: (r.n, r.t, r.u) for r in rows}
    assert got["NA"][0] is None and got["None"][0] is None and got[""][0] is None
    assert got[" NA"][0] == " NA" and got["na"][0] == "na"
    assert got["\tMet "][1] == "Met" and got[" Met "][1] == "Met"
    assert got[" Met "][2] == "Met" and got["\tMet "][2] == "\tMet " and got[""][2] is None


def test_canonical_status(spark):
    df = one_col(spark, [" in progress ", "CLOSED", "Cancelled ", None], "s string")
    got = [r.c for r in df.select(canonical_status("s", ("New", "In Progress", "Closed")).alias("c")).collect()]
    assert got == ["In Progress", "Closed", "cancelled", None]


def test_week_and_month_start(spark):
    df = one_col(spark, [dt.datetime(2024, 4, 7, 23, 59)], "t timestamp_ntz")
    row = df.select(week_start("t").alias("w"), month_start("t").alias("m")).first()
    assert row.w == dt.datetime(2024, 4, 1) and row.m == dt.datetime(2024, 4, 1)


def test_wall_clock_round_trip_ignores_session_zone(spark):
    df = one_col(spark, [dt.datetime(2024, 3, 10, 2, 30)], "t timestamp_ntz")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = df.select(instant_wall_clock(wall_clock_instant("t")).alias("back")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert row.back == dt.datetime(2024, 3, 10, 2, 30)
