"""Column expressions for ticket times and durations.

All times are wall-clock timestamps without a zone (``timestamp_ntz``), so no
expression here depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from deskpulse.functions.text import col_

# 'yyyy-MM-dd H:mm' or 'yyyy-MM-dd H:mm:ss', hour with one or two digits.
_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{1,2}:[0-9]{2}(:[0-9]{2})?\z"


def parse_ticket_time(c: Column | str) -> Column:
    """Parse export time text into ``timestamp_ntz``; NULL unless it names a real date and time.

    The pattern check admits exactly the two export forms; Spark's own cast then
    rejects impossible dates and clock readings (29 February of a common year,
    hour 24, second 60). A zone-less cast keeps the value a wall-clock time,
    whatever the session time zone.
    """
    c = col_(c)
    return F.when(c.rlike(_TIME_PATTERN), c.try_cast("timestamp_ntz"))


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """Signed fractional minutes from ``start`` to ``end``; NULL if either is NULL."""
    seconds = (col_(end) - col_(start)).cast("decimal(24,6)").cast("double")
    return seconds / F.lit(60.0)


def week_start(c: Column | str) -> Column:
    """Midnight of the Monday on or before the date of ``c``, without zone."""
    return F.trunc(F.to_date(col_(c)), "week").cast("timestamp_ntz")


def month_start(c: Column | str) -> Column:
    """Midnight of the first day of the month of ``c``, without zone."""
    return F.trunc(F.to_date(col_(c)), "month").cast("timestamp_ntz")


def add_minutes(ts: Column | str, minutes: Column | str) -> Column:
    """``ts`` plus a whole number of minutes."""
    return col_(ts) + F.make_dt_interval(F.lit(0), F.lit(0), col_(minutes).cast("long"))


def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def wall_clock_instant(c: Column | str) -> Column:
    """A wall-clock time as the instant it names in UTC (``timestamp``), independent of the session zone.

    Event-time watermarks need an instant type; reading wall clocks as UTC keeps
    hour boundaries on the wall clock.
    """
    micros = ((col_(c) - _epoch()).cast("decimal(24,6)") * F.lit(1_000_000)).cast("long")
    return F.timestamp_micros(micros)


def instant_wall_clock(c: Column | str) -> Column:
    """Inverse of ``wall_clock_instant``: the UTC wall clock of an instant, as ``timestamp_ntz``."""
    seconds = (F.unix_micros(col_(c)) / F.lit(1_000_000)).cast("decimal(18,6)")
    return _epoch() + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), seconds)
