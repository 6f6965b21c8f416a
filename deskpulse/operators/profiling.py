"""Profiling of the raw extract and the clean rows.

Generic over any DataFrame: the schema drives the expressions, and every
profile is one aggregate pass (plus a grouped pass for value frequencies) whose
small result is stacked into rows by Spark, not by the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from deskpulse.functions.rules import MISSING_TOKENS
from deskpulse.functions.text import is_missing, null_if_missing
from deskpulse.functions.timecols import parse_ticket_time
from deskpulse.operators.quantiles import with_percentiles


def _sql_str(s: str) -> str:
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


def column_overview(df: DataFrame) -> DataFrame:
    """position, column_name, dtype, row_count: the table's shape, one row per column."""
    entries = ", ".join(
        f"{i}, {_sql_str(f.name)}, {_sql_str(f.dataType.simpleString().lower())}"
        for i, f in enumerate(df.schema.fields, start=1))
    counted = df.agg(F.count(F.lit(1)).alias("row_count"))
    return counted.selectExpr(
        f"stack({len(df.schema.fields)}, {entries}) as (position, column_name, dtype)", "row_count"
    ).select(F.col("position").cast("int"), "column_name", "dtype", "row_count").orderBy("position")


def table_preview(df: DataFrame, rows: int = 5) -> DataFrame:
    """The first ``rows`` rows of a table, for a glance at its raw text; the limit is the feature."""
    return df.limit(rows)


def null_counts(df: DataFrame, tokens=MISSING_TOKENS) -> DataFrame:
    """column_name, null_count: missing values per column (tokens count for text), most first."""
    exprs = []
    for i, f in enumerate(df.schema.fields):
        missing = is_missing(f.name, tokens) if isinstance(f.dataType, StringType) else F.col(f.name).isNull()
        exprs.append(F.count_if(missing).cast("long").alias(f"c{i}"))
    entries = ", ".join(f"{_sql_str(f.name)}, c{i}" for i, f in enumerate(df.schema.fields))
    return (df.agg(*exprs)
            .selectExpr(f"stack({len(exprs)}, {entries}) as (column_name, null_count)")
            .orderBy(F.col("null_count").desc(), F.col("column_name").asc()))


def _long_values(df: DataFrame, columns, tokens=MISSING_TOKENS) -> DataFrame:
    """(column_name, value) for the given text columns, missing values dropped."""
    return (df.select(*[null_if_missing(c, tokens).alias(c) for c in columns])
            .unpivot([], list(columns), "column_name", "value")
            .where(F.col("value").isNotNull()))


def top_values(counts: DataFrame, limit_per_column: Column, order: list[Column]) -> DataFrame:
    """Keep the first rows per column_name by ``order`` where ``limit_per_column`` allows.

    ``row_number() <= k`` is cut per partition before the exchange (a partial
    window group limit), so a column with millions of values never brings them
    together in one task.
    """
    w = Window.partitionBy("column_name").orderBy(*order)
    return counts.withColumn("_rank", F.row_number().over(w)).where(
        limit_per_column.isNull() | (F.col("_rank") <= limit_per_column)).drop("_rank")


def value_counts(df: DataFrame, columns=("status", "priority", "survey_results"),
                 top_columns=(("agent_group", 10),), tokens=MISSING_TOKENS) -> DataFrame:
    """column_name, value, tickets: frequencies of chosen columns; some limited to their top values."""
    all_cols = list(columns) + [c for c, _ in top_columns]
    counts = _long_values(df, all_cols, tokens).groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("tickets"))
    limit = F.lit(None).cast("int")
    for c, k in top_columns:
        limit = F.when(F.col("column_name") == c, F.lit(k)).otherwise(limit)
    kept = top_values(counts, limit, [F.col("tickets").desc(), F.col("value").asc()])
    return kept.orderBy(F.col("column_name"), F.col("tickets").desc(), F.col("value"))


def duration_summary(clean: DataFrame, columns=("first_response_minutes", "resolution_minutes")) -> DataFrame:
    """column_name, count, mean, std, min, p25, p50, p75, max for each duration column."""
    long = clean.select(*columns).unpivot([], list(columns), "column_name", "v")
    # One global aggregate stacked into a row per column, so every column has a row even without data.
    exprs = []
    for i, c in enumerate(columns):
        exprs += [F.count(c).alias(f"n{i}"), F.avg(c).alias(f"mean{i}"), F.stddev_samp(c).alias(f"std{i}"),
                  F.min(c).alias(f"min{i}"), F.max(c).alias(f"max{i}")]
    entries = ", ".join(f"{_sql_str(c)}, n{i}, mean{i}, std{i}, min{i}, max{i}" for i, c in enumerate(columns))
    stats = clean.agg(*exprs).selectExpr(
        f"stack({len(columns)}, {entries}) as (column_name, count, mean, std, min, max)")
    out = with_percentiles(stats, long, ["column_name"], "v", (0.25, 0.5, 0.75), ["p25", "p50", "p75"])
    return out.select("column_name", "count", "mean", "std", "min", "p25", "p50", "p75", "max")


def sla_match_distribution(clean: DataFrame) -> DataFrame:
    """sla, matches, tickets: how often the label flag agrees with the recalculated flag."""
    pairs = clean.select(
        (F.col("response_sla_met_recalc") == F.col("response_sla_flag_bool")).alias("response"),
        (F.col("resolution_sla_met_recalc") == F.col("resolution_sla_flag_bool")).alias("resolution"),
    ).unpivot([], ["response", "resolution"], "sla", "matches")
    return pairs.groupBy("sla", "matches").agg(F.count(F.lit(1)).alias("tickets")).orderBy("sla", "matches")


def allowed_values_check(df: DataFrame, domains: DataFrame, checked_columns) -> DataFrame:
    """column_name, value, problem, rows: unexpected values seen and allowed values never seen.

    ``checked_columns`` are the domain columns present in ``df``; values are
    compared exactly, NULL ignored.
    """
    observed = (df.select(*checked_columns).unpivot([], list(checked_columns), "column_name", "value")
                .where(F.col("value").isNotNull())
                .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows")))
    allowed = (domains.where(F.col("column_name").isin(*checked_columns))
               .select("column_name", F.col("allowed_value").alias("value")).distinct()
               .withColumn("_allowed", F.lit(True)))
    joined = observed.join(allowed, ["column_name", "value"], "full_outer")
    return (joined.where(F.col("rows").isNull() | F.col("_allowed").isNull())
            .select("column_name", "value",
                    F.when(F.col("_allowed").isNull(), F.lit("unexpected")).otherwise(F.lit("missing")).alias("problem"),
                    F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"))
            .orderBy("column_name", "problem", "value"))


def coordinate_range_check(fact: DataFrame, lat_range=(-90.0, 90.0), lon_range=(-180.0, 180.0)) -> DataFrame:
    """column_name, violations: coordinates outside their valid range (bounds valid, NULL ignored)."""
    counts = fact.agg(
        F.count_if(~F.col("latitude").between(*lat_range)).cast("long").alias("c0"),
        F.count_if(~F.col("longitude").between(*lon_range)).cast("long").alias("c1"),
    )
    return counts.selectExpr("stack(2, 'latitude', c0, 'longitude', c1) as (column_name, violations)")


def _value_list() -> Column:
    """``value(count)`` of every row of a group, most frequent first."""
    pairs = F.array_sort(F.collect_list(F.struct((-F.col("n")).alias("k"), F.col("value"), F.col("n"))))
    return F.array_join(F.transform(pairs, lambda s: F.concat(s["value"], F.lit("("), s["n"].cast("string"), F.lit(")"))), ", ")


def values_catalog(df: DataFrame, small_domain: int = 20, top: int = 20, tokens=MISSING_TOKENS, type_share: float = 0.9) -> DataFrame:
    """Per-column catalog of a raw all-text table.

    column, dtype (inferred: int, double, datetime or string), null_count,
    unique_count, min and max (typed, for numbers and times), allowed_values
    (sorted members of domains with at most ``small_domain`` values) and
    top_values (``value(count)`` of the ``top`` most frequent values otherwise).

    A column has the narrowest type that at least ``type_share`` of its filled rows fit, so a
    few bad values don't turn a time column into text. ``misfits`` counts the rows that
    don't fit and ``misfit_values`` lists their most frequent texts; min and max leave them out.
    """
    text_cols = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    long_form = _long_values(df, text_cols, tokens)
    counts = long_form.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))

    v = F.col("value")
    as_int = F.when(v.rlike(r"^[+-]?[0-9]+$"), v.try_cast("long"))
    as_double = F.when(v.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"), v.try_cast("double"))
    as_time = parse_ticket_time(v)
    types = {"int": as_int, "double": as_double, "datetime": as_time}
    per_column = counts.groupBy("column_name").agg(
        F.sum("n").alias("filled"),
        F.count(F.lit(1)).alias("unique_count"),
        *[F.coalesce(F.sum(F.when(typed.isNotNull(), F.col("n"))), F.lit(0)).alias(f"rows_{name}") for name, typed in types.items()],
        F.min(as_double).alias("min_num"), F.max(as_double).alias("max_num"),
        F.min(as_time).alias("min_time"), F.max(as_time).alias("max_time"),
    )
    nulls = null_counts(df.select(*text_cols), tokens)
    dtype = F.coalesce(*[F.when(F.col(f"rows_{name}") >= F.col("filled") * type_share, name) for name in types], F.lit("string"))
    per_column = per_column.withColumn("dtype", dtype)
    numeric, timed = F.coalesce(F.col("dtype").isin("int", "double"), F.lit(False)), F.col("dtype") == "datetime"
    # The few values that speak against a column's type, most frequent first.
    fits = F.lit(True)
    for name, typed in types.items():
        fits = F.when(F.col("dtype") == name, typed.isNotNull()).otherwise(fits)
    strays = counts.join(F.broadcast(per_column.select("column_name", "dtype")), "column_name").where(~fits)
    totals = strays.groupBy("column_name").agg(F.sum("n").alias("misfits"))
    listed = top_values(strays.select("column_name", "value", "n"), F.lit(top), [F.col("n").desc(), F.col("value").asc()])
    misfits = totals.join(listed.groupBy("column_name").agg(_value_list().alias("misfit_values")), "column_name")

    # At most ``top`` values per column survive, so the lists below stay bounded; a
    # small domain fits in them whole.
    ranked = top_values(counts, F.lit(max(top, small_domain)), [F.col("n").desc(), F.col("value").asc()])
    tops = ranked.groupBy("column_name").agg(
        _value_list().alias("top_list"),
        F.array_join(F.array_sort(F.collect_list("value")), ", ").alias("sorted_list"),
    )
    catalog = nulls.join(per_column, "column_name", "left").join(tops, "column_name", "left").join(misfits, "column_name", "left")
    small = F.col("unique_count") <= small_domain
    return catalog.select(
        F.col("column_name").alias("column"),
        F.coalesce("dtype", F.lit("string")).alias("dtype"),
        F.col("null_count"),
        F.coalesce(F.col("unique_count"), F.lit(0)).cast("long").alias("unique_count"),
        F.when(numeric, F.col("min_num").cast("string")).when(timed, F.col("min_time").cast("string"))
        .alias("min"),
        F.when(numeric, F.col("max_num").cast("string")).when(timed, F.col("max_time").cast("string"))
        .alias("max"),
        F.when(small & ~numeric, F.col("sorted_list")).alias("allowed_values"),
        F.when(~small | numeric, F.col("top_list")).alias("top_values"),
        F.when(F.col("unique_count") == F.col("filled"), F.lit("unique per row"))
        .when(F.col("filled").isNull(), F.lit("no values")).alias("note"),
        F.coalesce("misfits", F.lit(0)).cast("long").alias("misfits"),
        "misfit_values",
    ).orderBy("column")
