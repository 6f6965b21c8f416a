"""Exact, linearly interpolated percentiles that never gather a group in one task.

Spark's ``percentile`` merges every distinct value of a group in one task, so
one hot group (a team with a third of all tickets, or a median over the whole
fact) would have to fit in one executor. Here the work is spread instead:

1. count rows per (group, value), which combines map-side and spreads a hot
   group over many tasks by value;
2. range-partition those counts by (group, value), so each partition holds a
   contiguous slice of each group's sorted values, and materialise them;
3. within each (partition, group) slice take running counts, and offset each
   slice by the totals of the earlier slices of its group (a window over at
   most one row per partition and group);
4. every (group, value) now knows the ranks it covers; the two ranks around
   each percentile position are found by joining with the (small) table of
   target ranks per group, and interpolated.

For ``n`` values the position of ``q`` is ``1 + q (n - 1)``, as in
PERCENTILE_CONT; NULL values are ignored and a group without values gets NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskpulse.session import materialize

# Largest target-rank table (groups times percentiles) broadcast to the rank join.
MAX_BROADCAST_TARGETS = 200_000


def _null_safe_on(keys: list[str], prefix: str) -> Column:
    """Null-safe equality of each key with its prefixed copy: a NULL key is a group of its own."""
    on = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"{prefix}{k}"))
        on = c if on is None else on & c
    return on


def exact_percentiles(df: DataFrame, keys: list[str], value: Column | str, qs, names,
                      partitions: int | None = None) -> DataFrame:
    """One row per group of ``keys`` that has rows, with one column per percentile in ``qs``.

    ``names`` gives the output column names, in the order of ``qs``. Groups whose
    values are all NULL are kept, with NULL percentiles. The input is scanned
    once; every later step reads the materialised counts.
    """
    spark = df.sparkSession
    v = F.col(value) if isinstance(value, str) else value
    whole = not keys
    if whole:
        # One group over all rows: a constant key keeps every step an ordinary keyed step.
        df, keys = df.withColumn("_all", F.lit(0)), ["_all"]
    counts = (df.select(*[F.col(k) for k in keys], v.cast("double").alias("_v"))
              .groupBy(*keys, "_v").agg(F.count(F.lit(1)).alias("_c")))
    p = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Writing the slice number of every (group, value) once keeps the slices stable for all later steps.
    sliced = materialize(counts.repartitionByRange(p, *keys, "_v").withColumn("_pid", F.spark_partition_id()),
                         "percentile-slices")
    groups = sliced.groupBy(*keys).agg(F.sum(F.when(F.col("_v").isNotNull(), F.col("_c"))).alias("_n"))
    if whole:
        # A percentile over all rows is one row even when there are no rows.
        groups = spark.range(1).select(F.lit(0).alias("_all")).join(groups, "_all", "left")
    valued = sliced.where(F.col("_v").isNotNull())

    slice_keys = ["_pid", *keys]
    within = Window.partitionBy(*slice_keys).orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    local = valued.withColumn("_local_end", F.sum("_c").over(within))
    slice_totals = valued.groupBy(*slice_keys).agg(F.sum("_c").alias("_s"))
    earlier = Window.partitionBy(*keys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = slice_totals.withColumn("_offset", F.coalesce(F.sum("_s").over(earlier), F.lit(0)))
    offsets = offsets.select(*[F.col(k).alias(f"_o_{k}") for k in slice_keys], "_offset")
    ranked = (local.join(offsets, _null_safe_on(slice_keys, "_o_"))
              .select(*keys, "_v", (F.col("_offset") + F.col("_local_end") - F.col("_c") + 1).alias("_start"),
                      (F.col("_offset") + F.col("_local_end")).alias("_end")))

    targets = groups.where(F.col("_n") > 0).select(
        *keys, F.posexplode(F.array(*[F.lit(float(q)) for q in qs])).alias("_qi", "_q"), "_n")
    targets = targets.withColumn("_pos", F.lit(1.0) + F.col("_q") * (F.col("_n") - 1)).select(
        *[F.col(k).alias(f"_t_{k}") for k in keys], "_qi", "_pos",
        F.floor("_pos").cast("long").alias("_lo"), F.ceil("_pos").cast("long").alias("_hi"))
    # Target keys carry their own names so the joins below are never ambiguous self-joins.
    small = targets.count() <= MAX_BROADCAST_TARGETS
    t = F.broadcast(targets) if small else targets
    covers = (F.col("_start") <= F.col("_hi")) & (F.col("_end") >= F.col("_lo"))
    hits = ranked.join(t, _null_safe_on(keys, "_t_") & covers, "inner").select(
        *keys, "_qi", "_pos", "_lo", "_hi", "_v", "_start", "_end")
    lo_v = F.max(F.when((F.col("_start") <= F.col("_lo")) & (F.col("_end") >= F.col("_lo")), F.col("_v")))
    hi_v = F.max(F.when((F.col("_start") <= F.col("_hi")) & (F.col("_end") >= F.col("_hi")), F.col("_v")))
    per_q = hits.groupBy(*keys, "_qi").agg(lo_v.alias("_a"), hi_v.alias("_b"), F.first("_pos").alias("_pos"),
                                           F.first("_lo").alias("_lo"))
    per_q = per_q.withColumn("_p", F.col("_a") + (F.col("_pos") - F.col("_lo")) * (F.col("_b") - F.col("_a")))
    wide = per_q.groupBy(*keys).agg(*[F.max(F.when(F.col("_qi") == i, F.col("_p"))).alias(name)
                                      for i, name in enumerate(names)])
    wide = wide.select(*[F.col(k).alias(f"_w_{k}") for k in keys], *names)
    out = groups.join(wide, _null_safe_on(keys, "_w_"), "left").select(*keys, *names)
    return out.drop("_all") if whole else out


def with_percentiles(aggregated: DataFrame, rows: DataFrame, keys: list[str], value: Column | str, qs,
                     names) -> DataFrame:
    """``aggregated`` (one row per group of ``keys``) with exact percentiles of ``value`` added."""
    pct = exact_percentiles(rows, keys, value, qs, names)
    if not keys:
        return _attach_single(aggregated, pct)
    pct = pct.select(*[F.col(k).alias(f"_w_{k}") for k in keys], *names)
    return aggregated.join(pct, _null_safe_on(keys, "_w_"), "left").drop(*[f"_w_{k}" for k in keys])


def _attach_single(aggregated: DataFrame, pct: DataFrame) -> DataFrame:
    """Attach the one-row global percentiles to a one-row aggregate via a constant key."""
    a = aggregated.withColumn("_one", F.lit(1))
    b = pct.withColumn("_w_one", F.lit(1))
    return a.join(b, F.col("_one") == F.col("_w_one"), "left").drop("_one", "_w_one")
