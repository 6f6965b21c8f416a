"""Aggregate expressions for rates, means and percentiles.

Rates and means are rounded half up with exact integer arithmetic, as a
``NUMERIC`` database column would: 23 of 160 is 14.375 and gives 14.38, where
double arithmetic gives 14.37. Counts stay exact at any row count because the
arithmetic runs on ``decimal(38,0)``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from deskpulse.functions.text import col_

# Microseconds in one minute: durations are whole microseconds, so a mean of
# minutes is the exact ratio sum(micros) / (n * this).
MICROS_PER_MINUTE = 60_000_000


def round_ratio(num: Column, den: Column, digits: int = 2) -> Column:
    """``num / den`` rounded half away from zero to ``digits`` decimals, as a double.

    NULL when ``den`` is 0 or NULL. Both sides are whole numbers.
    """
    num = num.cast("decimal(38,0)")
    den = den.cast("decimal(38,0)")
    scale = 10**digits
    a = F.abs(num) * F.lit(2 * scale) + den
    b = den * F.lit(2)
    q = (a - F.pmod(a, b)) / b  # exact: a - pmod(a, b) is a multiple of b
    signed = F.when(num < 0, -q).otherwise(q)
    return F.when(den > 0, signed.cast("double") / F.lit(float(scale)))


def pct(condition: Column, denominator: Column) -> Column:
    """Percent (0-100, two decimals) of rows where ``condition`` holds over a row count."""
    return round_ratio(F.count_if(condition) * F.lit(100), denominator)


def flag_pct(flag: Column | str) -> Column:
    """Percent of true flags among rows whose flag is not NULL."""
    flag = col_(flag)
    return pct(flag, F.count(flag))


def score_pct(score: Column | str, value: int) -> Column:
    """Percent of non-NULL scores equal to ``value``."""
    score = col_(score)
    return pct(score == F.lit(value), F.count(score))


def exact_mean2(c: Column | str) -> Column:
    """Exact mean of a whole-number column rounded half up to two decimals."""
    c = col_(c)
    return round_ratio(F.sum(c.cast("decimal(38,0)")), F.count(c))


def minutes_to_micros(c: Column | str) -> Column:
    """Whole microseconds behind a duration in fractional minutes."""
    return F.round(col_(c) * F.lit(float(MICROS_PER_MINUTE))).cast("long")


def exact_mean2_minutes(c: Column | str) -> Column:
    """Exact mean of a minutes column (built from microsecond durations), two decimals."""
    c = col_(c)
    micros = minutes_to_micros(c).cast("decimal(38,0)")
    return round_ratio(F.sum(micros), F.count(c) * F.lit(MICROS_PER_MINUTE))


def median(c: Column | str) -> Column:
    """Exact, linearly interpolated median of the non-NULL values."""
    return F.percentile(col_(c), F.lit(0.5))


def percentiles(c: Column | str, qs) -> Column:
    """Exact, linearly interpolated percentiles as an array, one per ``qs`` entry."""
    return F.percentile(col_(c), F.array(*[F.lit(float(q)) for q in qs]))
