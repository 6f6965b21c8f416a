"""Readers for the help-desk tables, each with a declared schema.

Declaring the schema means no inference pass over the data and a loud error
when an export changes shape.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from deskpulse.functions.rules import RAW_TEXT_COLUMNS

TICKET_EXPORT_SCHEMA = StructType(
    [StructField(c, StringType()) for c in RAW_TEXT_COLUMNS]
    + [StructField("batch_id", LongType()), StructField("extracted_at", TimestampNTZType())]
)

STATUS_LOG_SCHEMA = StructType([
    StructField("event_id", LongType()),
    StructField("ticket_id", StringType()),
    StructField("seq", IntegerType()),
    StructField("event_time", TimestampNTZType()),
    StructField("status", StringType()),
    StructField("changed_by", StringType()),
    StructField("logged_at", TimestampNTZType()),
    StructField("comment", StringType()),
])

SLA_TARGETS_SCHEMA = StructType([
    StructField("priority_name", StringType()),
    StructField("tier_name", StringType()),
    StructField("response_target_minutes", IntegerType()),
    StructField("resolution_target_minutes", IntegerType()),
])

DIMENSION_MEMBERS_SCHEMA = StructType([
    StructField("dimension", StringType()),
    StructField("member_id", IntegerType()),
    StructField("member_name", StringType()),
])

VALUE_DOMAINS_SCHEMA = StructType([
    StructField("column_name", StringType()),
    StructField("allowed_value", StringType()),
])

SCHEMAS = {
    "ticket_export": TICKET_EXPORT_SCHEMA,
    "ticket_status_log": STATUS_LOG_SCHEMA,
    "sla_targets": SLA_TARGETS_SCHEMA,
    "dimension_members": DIMENSION_MEMBERS_SCHEMA,
    "value_domains": VALUE_DOMAINS_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one of the help-desk tables from ``tables_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def spread_small_input(df: DataFrame) -> DataFrame:
    """Spread an input that arrives in fewer splits than the cluster has cores.

    A small extract can sit in one or two Parquet row groups and would then be
    cleaned by one or two tasks. Only then is it redistributed round-robin; a
    large input already has at least one split per core and is left as it is,
    so no extra shuffle happens at scale.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def read_ticket_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ticket_export")


def read_status_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spread_small_input(read_table(spark, tables_dir, "ticket_status_log"))


def read_sla_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "sla_targets")


def read_dimension_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "dimension_members")


def read_value_domains(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "value_domains")
