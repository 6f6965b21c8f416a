"""Intake of raw CSV exports: typed rows for the warehouse load, and a ledger of what could not be typed.

Exports are read as text, exactly as written. Rows whose values all have an accepted form are
staged as clean rows; the others are set aside with their raw text and the columns at fault, so
one bad value never stops an intake. Both lie in one table with a partition for each batch, and
taking an export in again replaces its batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from deskpulse.functions.rules import RAW_TEXT_COLUMNS, TIME_COLUMNS
from deskpulse.functions.text import is_missing
from deskpulse.operators.cleaning import CLEAN_COLUMNS, clean_tickets
from deskpulse.session import path_exists
from deskpulse.sources.csv_staging import CSV_OPTIONS, normalise_header

#: Raw columns whose text must have an accepted form, with the clean column that is NULL if it hasn't.
TYPED_COLUMNS = {c: c for c in (*TIME_COLUMNS, "agent_interactions", "latitude", "longitude")} | {"survey_results": "satisfaction_score"}
#: Names the fault of a row that has more or fewer fields than its header.
MALFORMED = "malformed_row"


class MissingExport(FileNotFoundError):
    """Raised when an expected export is not there; nothing was taken in."""


class MissingColumns(ValueError):
    """Raised when an export lacks a column that the load can't do without; nothing was taken in."""


def _header(spark: SparkSession, export: str) -> tuple[str, ...]:
    if not path_exists(spark, export):
        raise MissingExport(export)
    found = tuple(normalise_header(c) for c in spark.read.options(**CSV_OPTIONS).option("multiLine", "true").csv(export).columns)
    if absent := sorted({*TIME_COLUMNS, "batch_id", "extracted_at"} - set(found)):
        raise MissingColumns(f"{export}: {', '.join(absent)}")
    return found


def read_exports(spark: SparkSession, exports: list[str]) -> DataFrame:
    """All rows of the exports as text, with batch_id, extracted_at and the text of malformed rows.

    An export is a file or a folder of files. Each may have its columns in an order of its own;
    those with the same header are read in one scan, a task for each file, since a quoted value
    may hold line breaks.
    """
    by_header: dict[tuple[str, ...], list[str]] = {}
    for export in exports:
        by_header.setdefault(_header(spark, export), []).append(export)
    rows = None
    for header, paths in by_header.items():
        schema = StructType([StructField(c, StringType()) for c in (*header, MALFORMED)])
        part = (spark.read.schema(schema).options(**CSV_OPTIONS).option("multiLine", "true")
                .option("columnNameOfCorruptRecord", MALFORMED).csv(paths))
        absent = {c: F.lit(None).cast("string") for c in RAW_TEXT_COLUMNS if c not in header}
        part = part.withColumns(absent).select(*RAW_TEXT_COLUMNS, F.col("batch_id").try_cast("long").alias("batch_id"),
                                               F.col("extracted_at").try_cast("timestamp_ntz").alias("extracted_at"), MALFORMED)
        rows = part if rows is None else rows.unionByName(part)
    return rows


def take_in_exports(spark: SparkSession, exports: list[str], target: str) -> DataFrame:
    """Take raw exports into the table at ``target`` and return the rejected values of all its batches.

    The columns of the result are column_name, value (exactly as exported), rows and batches.
    ``staged_rows`` and ``quarantined_rows`` read the table.
    """
    rows = clean_tickets(read_exports(spark, exports).withColumn("raw", F.struct(*RAW_TEXT_COLUMNS, MALFORMED)), keep=("raw", "extracted_at", "batch_id"))
    faults = [F.when(~is_missing(F.col("raw")[c]) & F.col(clean).isNull(), F.lit(c)) for c, clean in TYPED_COLUMNS.items()]
    faults.append(F.when(F.col("raw")[MALFORMED].isNotNull(), F.lit(MALFORMED)))
    judged = rows.withColumn("faults", F.array_compact(F.array(*faults))).withColumn("accepted", F.size("faults") == 0)
    kept = judged.withColumn("raw", F.when(~F.col("accepted"), F.col("raw")))
    kept.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(target)
    return rejected_values(quarantined_rows(spark, target))


def staged_rows(spark: SparkSession, target: str) -> DataFrame:
    """The typed rows that the warehouse load takes: clean rows with batch_id and extracted_at."""
    return spark.read.parquet(target).where("accepted").select(*CLEAN_COLUMNS, F.col("batch_id").cast("long").alias("batch_id"), "extracted_at")


def quarantined_rows(spark: SparkSession, target: str) -> DataFrame:
    """The rows set aside: their raw text and the columns at fault."""
    return spark.read.parquet(target).where("not accepted").select(F.col("batch_id").cast("long").alias("batch_id"), "extracted_at", "faults", "raw.*")


def rejected_values(quarantined: DataFrame) -> DataFrame:
    """column_name, value, rows, batches: each rejected text with the rows and batches that hold it."""
    value = F.create_map(*[x for c in (*TYPED_COLUMNS, MALFORMED) for x in (F.lit(c), F.col(c))])
    found = quarantined.select("batch_id", value.alias("values"), F.explode("faults").alias("column_name"))
    return found.groupBy("column_name", F.col("values")[F.col("column_name")].alias("value")).agg(
        F.count("*").alias("rows"), F.count_distinct("batch_id").alias("batches"))
