"""Checks on the star schema: load constraints, the data-quality suite and reconciliation.

Each check is a count computed by Spark; the fact side runs as one scan with
broadcast lookups of the (small) dimension id sets, plus one key count for
uniqueness that reuses the fact's partitioning by ticket id.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskpulse.functions.rules import (
    BACKLOG_STATUSES,
    DIMENSIONS,
    EXPECTED_DIMENSION_SIZES,
    FACT_TEXT_LIMITS,
    SATISFIED_SCORE,
)
from deskpulse.functions.text import trim_to_null
from deskpulse.operators.dimensions import dimension_table
from deskpulse.operators.quantiles import with_percentiles


def _stack(df: DataFrame, names: list[tuple[str, ...]], label_cols: tuple[str, ...], value_col: str) -> DataFrame:
    """Turn a one-row frame of columns c0..cN into N rows labelled by ``names``."""
    parts = []
    for i, labels in enumerate(names):
        parts.append(", ".join(f"'{x}'" for x in labels) + f", c{i}")
    cols = ", ".join(label_cols + (value_col,))
    return df.selectExpr(f"stack({len(names)}, {', '.join(parts)}) as ({cols})")


def _duplicated_values(df: DataFrame, key: str) -> DataFrame:
    return df.where(F.col(key).isNotNull()).groupBy(key).count().where("count > 1")


def _count_rows(df: DataFrame, label: str, label_col: str, value_col: str) -> DataFrame:
    """A one-row frame (label, number of rows of ``df``)."""
    return df.agg(F.count(F.lit(1)).cast("long").alias(value_col)).select(
        F.lit(label).alias(label_col), value_col)


def constraint_violations(members: DataFrame, fact: DataFrame, dimensions=DIMENSIONS,
                          text_limits=FACT_TEXT_LIMITS, broadcast: bool = True) -> DataFrame:
    """table_name, constraint_name, violations for the six dimensions and the fact.

    Unique constraints count values occurring more than once; the others count rows.
    """
    parts = []
    for dim, _, limit in dimensions:
        d = members.where(F.col("dimension") == F.lit(dim))
        table = f"dim_{dim}"
        row_checks = d.agg(
            F.count_if(F.col("member_name").isNull()).cast("long").alias("c0"),
            F.count_if(F.length("member_name") > limit).cast("long").alias("c1"),
        )
        parts += [
            _count_rows(_duplicated_values(d, "member_id"), "pk_unique", "constraint_name", "violations"),
            _count_rows(_duplicated_values(d, "member_name"), "name_unique", "constraint_name", "violations"),
            _stack(row_checks, [("name_not_null",), ("name_length",)], ("constraint_name",), "violations"),
        ]
        parts[-3:] = [p.select(F.lit(table).alias("table_name"), "constraint_name", "violations")
                      for p in parts[-3:]]

    # Fact: every row-level constraint in one scan with broadcast id lookups.
    probe = fact
    for dim, _, _ in dimensions:
        ids = dimension_table(members, dim).select(F.col(f"{dim}_id").alias(f"_{dim}_known")).distinct()
        ids = F.broadcast(ids) if broadcast else ids
        probe = probe.join(ids, probe[f"{dim}_id"] == ids[f"_{dim}_known"], "left")
    checks = [
        ("pk_not_null", F.count_if(F.col("ticket_id").isNull())),
        ("created_not_null", F.count_if(F.col("created_time").isNull())),
    ]
    for dim, _, _ in dimensions:
        checks.append((f"fk_{dim}_id",
                       F.count_if(F.col(f"{dim}_id").isNotNull() & F.col(f"_{dim}_known").isNull())))
    for col, limit in text_limits:
        checks.append((f"length_{col}", F.count_if(F.length(col) > limit)))
    row_counts = probe.agg(*[e.cast("long").alias(f"c{i}") for i, (_, e) in enumerate(checks)])
    fact_rows = _stack(row_counts, [(n,) for n, _ in checks], ("constraint_name",), "violations")
    pk_dups = _count_rows(_duplicated_values(fact, "ticket_id"), "pk_unique", "constraint_name", "violations")
    for p in (pk_dups, fact_rows):
        parts.append(p.select(F.lit("fact_ticket").alias("table_name"), "constraint_name", "violations"))
    return reduce(DataFrame.unionByName, parts).select(
        "table_name", "constraint_name", F.col("violations").cast("long"))


def quality_suite(fact: DataFrame, members: DataFrame, raw: DataFrame,
                  expected_sizes=EXPECTED_DIMENSION_SIZES, backlog_statuses=BACKLOG_STATUSES,
                  dimensions=DIMENSIONS, broadcast: bool = True) -> DataFrame:
    """check_name, actual, expected, passed for the loaded warehouse.

    The expected fact size is the number of distinct space-trimmed, non-empty
    ticket ids in the raw extract; every other check expects a fixed value.
    """
    probe = fact
    for dim, _, _ in dimensions:
        t = dimension_table(members, dim).dropDuplicates([f"{dim}_id"])
        probe = probe.join(F.broadcast(t) if broadcast else t, f"{dim}_id", "left")
    in_backlog = F.col("status_name").isin(*backlog_statuses)
    checks = [
        ("null_keys", F.count_if(F.col("ticket_id").isNull())),
        ("chronology_rows", F.count_if(~(
            (F.col("created_time") <= F.col("first_response_time"))
            & (F.col("first_response_time") <= F.col("resolution_time"))
            & (F.col("resolution_time") <= F.col("close_time"))))),
        ("negative_duration_rows", F.count_if(
            (F.col("first_response_minutes") < 0) | (F.col("resolution_minutes") < 0))),
    ]
    for dim, _, _ in dimensions:
        checks.append((f"orphans_{dim}", F.count_if(F.col(f"{dim}_name").isNull())))
    checks.append(("backlog_flag_mismatches", F.count_if(
        F.col("status_name").isNotNull() & (F.col("backlog_flag") != in_backlog))))
    actual = probe.agg(*[e.cast("long").alias(f"c{i}") for i, (_, e) in enumerate(checks)])
    zero_expected = _stack(actual, [(n,) for n, _ in checks], ("check_name",), "actual").withColumn(
        "expected", F.lit(0).cast("long"))

    row_count = fact.agg(F.count(F.lit(1)).cast("long").alias("actual")).select(
        F.lit("row_count").alias("check_name"), "actual")
    ids = raw.agg(F.count_distinct(trim_to_null("ticket_id")).cast("long").alias("expected")).select(
        F.lit("row_count").alias("check_name"), "expected")
    row_check = row_count.join(ids, "check_name")
    dup = _count_rows(_duplicated_values(fact, "ticket_id"), "duplicate_keys", "check_name", "actual") \
        .withColumn("expected", F.lit(0).cast("long"))
    sizes = []
    for dim, exp in expected_sizes.items():
        sizes.append(_count_rows(members.where(F.col("dimension") == F.lit(dim)), f"size_{dim}",
                                 "check_name", "actual").withColumn("expected", F.lit(exp).cast("long")))
    out = reduce(DataFrame.unionByName, [row_check, dup, zero_expected] + sizes)
    return out.withColumn("passed", F.coalesce(F.col("actual") == F.col("expected"), F.lit(False)))


def reconcile(clean: DataFrame, fact: DataFrame) -> DataFrame:
    """metric, source_value, warehouse_value, abs_diff, passed for five headline metrics.

    The clean side divides rates by all rows; the warehouse side by non-NULL
    values. Both sides are one aggregate each.
    """
    def side(df: DataFrame, all_rows: bool) -> DataFrame:
        n = F.count(F.lit(1))

        def rate(cond: Column, col: str) -> Column:
            den = n if all_rows else F.count(col)
            return F.when(den > 0, F.count_if(cond) * F.lit(100.0) / den)

        counted = df.agg(
            n.cast("double").alias("total_tickets"),
            rate(F.col("response_sla_flag_bool"), "response_sla_flag_bool").alias("response_sla_pct"),
            rate(F.col("resolution_sla_flag_bool"), "resolution_sla_flag_bool").alias("resolution_sla_pct"),
            rate(F.col("satisfaction_score") == SATISFIED_SCORE, "satisfaction_score").alias("satisfied_pct"),
        )
        return with_percentiles(counted, df, [], "resolution_minutes", (0.5,), ["median_resolution_minutes"])

    metrics = ["total_tickets", "response_sla_pct", "resolution_sla_pct",
               "median_resolution_minutes", "satisfied_pct"]
    tolerance = {"total_tickets": 0.0, "median_resolution_minutes": 1e-6}
    src = side(clean, True)
    wh = side(fact, False)
    stack_src = ", ".join(f"'{m}', {m}" for m in metrics)
    a = src.selectExpr(f"stack({len(metrics)}, {stack_src}) as (metric, source_value)")
    b = wh.selectExpr(f"stack({len(metrics)}, {stack_src}) as (metric, warehouse_value)")
    out = a.join(b, "metric").withColumn("abs_diff", F.abs(F.col("source_value") - F.col("warehouse_value")))
    tol = F.lit(1e-9)
    for m, t in tolerance.items():
        tol = F.when(F.col("metric") == m, F.lit(t)).otherwise(tol)
    passed = F.when(F.col("metric") == "total_tickets", F.col("abs_diff") == 0).otherwise(F.col("abs_diff") < tol)
    return out.withColumn("passed", F.coalesce(passed, F.lit(False))).select(
        "metric", "source_value", "warehouse_value", "abs_diff", "passed")
