"""A cube of KPI measures that can be added up over any slice."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskpulse.functions.rates import MICROS_PER_MINUTE, minutes_to_micros
from deskpulse.functions.rules import SATISFIED_SCORE
from deskpulse.functions.timecols import month_start

CUBE_KEYS = ("month_start", "priority_name", "agent_group_name", "topic_name", "country_name", "support_level_name", "source")
COUNTS = ("tickets", "backlog_tickets", "response_sla_met", "resolution_sla_met", "surveyed_tickets", "satisfied_tickets",
          "interactions", "timed_tickets")


def kpi_cube(fact: DataFrame, sketches: bool = False) -> DataFrame:
    """One row per month and combination of names that has a ticket, with sums that slices can add up.

    ``fact`` has names in place of ids. With ``sketches`` each row also holds a quantile sketch
    of its resolution minutes, which ``slice_cube`` merges into medians of any slice.
    """
    micros = F.coalesce(F.sum(minutes_to_micros("resolution_minutes")), F.lit(0))
    sketch = [F.kll_sketch_agg_double("resolution_minutes").alias("resolution_sketch")] if sketches else []
    return fact.withColumn("month_start", month_start("created_time")).groupBy(*CUBE_KEYS).agg(
        F.count("*").alias("tickets"), F.count_if("backlog_flag").alias("backlog_tickets"),
        F.count_if("response_sla_flag_bool").alias("response_sla_met"), F.count_if("resolution_sla_flag_bool").alias("resolution_sla_met"),
        F.count("satisfaction_score").alias("surveyed_tickets"), F.count_if(F.col("satisfaction_score") == SATISFIED_SCORE).alias("satisfied_tickets"),
        F.coalesce(F.sum("agent_interactions"), F.lit(0)).alias("interactions"), F.count("resolution_minutes").alias("timed_tickets"),
        (micros / F.lit(float(MICROS_PER_MINUTE))).alias("resolution_minutes"), *sketch)


def slice_cube(cube: DataFrame, by: tuple[str, ...]) -> DataFrame:
    """The cube's measures for each combination of fewer keys; filter the cube first to slice it.

    A cube with sketches also gives median_resolution_minutes, to within about 1.5 % of the ranks;
    it is NULL where no ticket has a duration.
    """
    sums = [F.sum(c).alias(c) for c in (*COUNTS, "resolution_minutes")]
    if "resolution_sketch" not in cube.columns:
        return cube.groupBy(*by).agg(*sums)
    merged = cube.groupBy(*by).agg(*sums, F.kll_merge_agg_double("resolution_sketch").alias("_sketch"))
    median = F.when(F.col("timed_tickets") > 0, F.kll_sketch_get_quantile_double("_sketch", F.lit(0.5)))
    return merged.withColumn("median_resolution_minutes", median).drop("_sketch")
