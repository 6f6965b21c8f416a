"""CSV sources and sinks: raw exports, and the hand-off of clean rows to the warehouse load.

The clean rows are rendered as text by Spark expressions first (times as
'yyyy-MM-dd HH:mm:ss', doubles as plain shortest decimals, booleans as
'True'/'False'), so the CSV writer only quotes. Text is never trimmed or
re-encoded: leading and trailing whitespace survive, quotes are doubled and
line breaks stay inside quoted fields. NULL is an empty field; an empty string
is a quoted empty field.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.functions.rules import MISSING_TOKENS
from deskpulse.functions.text import null_if_missing
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

#: How all CSV files of the library are written and read: text is never trimmed, quotes are doubled.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_SCI = r"^(-?)([0-9])\.([0-9]+)E(-?[0-9]+)$"


def plain_decimal_text(c: Column) -> Column:
    """A double as its shortest decimal text in positional form ('90.0', '1.5', '0.0001')."""
    s = c.cast("string")
    sign = F.regexp_extract(s, _SCI, 1)
    digits = F.concat(F.regexp_extract(s, _SCI, 2), F.regexp_extract(s, _SCI, 3))
    digits = F.regexp_replace(digits, "0+$", "")
    digits = F.when(digits == "", F.lit("0")).otherwise(digits)
    point = F.regexp_extract(s, _SCI, 4).cast("int") + 1
    n = F.length(digits)
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -point), digits)
    big = F.concat(digits, F.repeat(F.lit("0"), point - n), F.lit(".0"))
    mid = F.concat(F.substr(digits, F.lit(1), point), F.lit("."), F.substr(digits, point + 1))
    positional = F.concat(sign, F.when(point <= 0, small).when(point >= n, big).otherwise(mid))
    return F.when(s.rlike(_SCI), positional).otherwise(s)


def as_staging_text(df: DataFrame) -> DataFrame:
    """Every column rendered as staging text; NULL stays NULL."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, TimestampNTZType):
            # A cast writes the wall clock as it is; formatting would go through the session time zone.
            c = c.cast("string")
        elif isinstance(f.dataType, DoubleType):
            c = plain_decimal_text(c)
        elif isinstance(f.dataType, BooleanType):
            c = F.when(c, F.lit("True")).when(~c, F.lit("False"))
        elif isinstance(f.dataType, (IntegerType, LongType)):
            c = c.cast("string")
        cols.append(c.alias(f.name))
    return df.select(*cols)


def write_clean_csv(clean: DataFrame, path: str) -> None:
    """Write clean rows as a CSV folder with a header, replacing any earlier folder."""
    as_staging_text(clean).write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


# The writer leaves NULL as an unquoted empty field and writes empty text as "".
# The reader turns a field into NULL when it equals its null marker; with a
# marker that never occurs in text (U+0000), only the unquoted empty field is NULL.
_READ_NULL_MARKER = "\u0000"


def read_staging(spark: SparkSession, path: str, columns) -> DataFrame:
    """Read a staged CSV folder back as all-text rows with the given column names."""
    schema = StructType([StructField(c, StringType()) for c in columns])
    return (spark.read.schema(schema).options(**CSV_OPTIONS).option("multiLine", "true")
            .option("nullValue", _READ_NULL_MARKER).csv(path))


def normalise_header(name: str) -> str:
    """Export header to column name: surrounding spaces removed, lower case, inner spaces as '_'."""
    return "_".join(name.strip().lower().split(" "))


def read_raw_tickets_csv(spark: SparkSession, path: str, missing_tokens=None) -> DataFrame:
    """Read a raw ticket export written as CSV with a header, every column as text.

    Header names are normalised (``" Ticket ID "`` becomes ``ticket_id``),
    doubled quotes are unescaped, malformed rows fail the read, and empty fields
    or missing-value tokens become NULL. A missing file is an error.
    """
    tokens = MISSING_TOKENS if missing_tokens is None else missing_tokens
    raw = (spark.read.option("header", "true").option("quote", '"').option("escape", '"')
           .option("mode", "FAILFAST").option("multiLine", "true")
           .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
           .option("inferSchema", "false").csv(path))
    names = [normalise_header(c) for c in raw.columns]
    renamed = raw.toDF(*names)
    return renamed.select(*[null_if_missing(c, tokens).alias(c) for c in names])


class StagingCastError(ValueError):
    """Raised when staging text does not cast to its warehouse type; carries the counts per column."""

    def __init__(self, failures: dict[str, int]):
        self.failures = failures
        super().__init__("staging values that do not cast: " + ", ".join(f"{k}={v}" for k, v in failures.items()))


# Warehouse types of the staged clean columns; the other staged columns stay text.
STAGING_TYPES = {
    "created_time": "timestamp_ntz", "expected_sla_to_resolve": "timestamp_ntz",
    "expected_sla_to_first_response": "timestamp_ntz", "first_response_time": "timestamp_ntz",
    "resolution_time": "timestamp_ntz", "close_time": "timestamp_ntz",
    "first_response_minutes": "double", "resolution_minutes": "double", "latitude": "double",
    "longitude": "double", "response_sla_flag_bool": "boolean", "resolution_sla_flag_bool": "boolean",
    "backlog_flag": "boolean", "satisfaction_score": "int", "agent_interactions": "int",
}


def typed_staging(stg: DataFrame, types: dict[str, str] = STAGING_TYPES) -> tuple[DataFrame, DataFrame]:
    """Staging text to typed columns: trimmed, blank as NULL, then cast.

    Returns the typed rows and a one-row frame counting, per typed column, the
    values that were not blank but did not cast (``check_staging_casts`` raises
    on any). Text columns are only trimmed.
    """
    typed, failures = [], []
    for c in stg.columns:
        text = F.when(F.trim(F.col(c)) != F.lit(""), F.trim(F.col(c)))
        if c in types:
            cast = text.try_cast(types[c])
            typed.append(cast.alias(c))
            failures.append(F.count_if(text.isNotNull() & cast.isNull()).alias(c))
        else:
            typed.append(text.alias(c))
    return stg.select(*typed), stg.agg(*failures)


def check_staging_casts(failure_counts: DataFrame) -> None:
    """Raise ``StagingCastError`` when any staged value failed its cast."""
    row = failure_counts.first().asDict()
    bad = {k: v for k, v in row.items() if v}
    if bad:
        raise StagingCastError(bad)
