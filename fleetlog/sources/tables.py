"""Declared schemas and readers for the input tables.

Inputs are read with an explicit schema so that nothing is inferred at read
time and Parquet can prune columns and push filters into the scan.

* ``envelope_log`` / ``record_log``: message logs with the columns of Spark's
  Kafka source (value decoded as text): ``(topic, partition, offset)`` names a
  record, ``timestamp`` is its arrival.
* ``state_cells``: stored device state as wide-column cells.
* ``offset_ledger``: next offset to read per consumer group and partition.
* ``warehouse_readings``: flattened readings partitioned by arrival day.
* ``range_requests``: history lookups asked for by users.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LOG_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)

CELL_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("row_key", T.StringType()),
        T.StructField("family", T.StringType()),
        T.StructField("qualifier", T.StringType()),
        T.StructField("cell_time", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("group_id", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("until_offset", T.LongType()),
    ]
)

WAREHOUSE_COLUMNS = [
    "devicesysid",
    "dtype",
    "dataname",
    "datavalue",
    "devicetime",
    "servicetime",
    "year",
    "month",
    "day",
]
WAREHOUSE_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in WAREHOUSE_COLUMNS])

REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("business_sys_id", T.StringType()),
        T.StructField("instruction_type", T.StringType()),
        T.StructField("start_time", T.StringType()),
        T.StructField("end_time", T.StringType()),
    ]
)

SCHEMAS = {
    "envelope_log": LOG_SCHEMA,
    "record_log": LOG_SCHEMA,
    "state_cells": CELL_SCHEMA,
    "offset_ledger": LEDGER_SCHEMA,
    "warehouse_readings": WAREHOUSE_SCHEMA,
    "range_requests": REQUEST_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` under ``tables_dir`` (``<dir>/<name>.parquet``)."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def spread(df: DataFrame) -> DataFrame:
    """Rebalance a scan that yields fewer tasks than the session's parallelism.

    Parsing a log is the CPU-heavy step of every job.  A log stored in a few
    large row groups scans in a few tasks, leaving cores idle during the
    parse; such a scan is redistributed round-robin first.  A log of many
    files already yields enough tasks and is left as it is (no shuffle).
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


def envelope_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The history topic's log (JSON envelopes), spread if under-split."""
    return spread(read_table(spark, tables_dir, "envelope_log"))


def record_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The collection topic's log (pipe-delimited records), spread if under-split."""
    return spread(read_table(spark, tables_dir, "record_log"))


def state_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored device state as wide-column cells."""
    return read_table(spark, tables_dir, "state_cells")


def offset_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next offset per consumer group, topic and partition."""
    return read_table(spark, tables_dir, "offset_ledger")


def warehouse_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flattened readings, one row per stored reading."""
    return read_table(spark, tables_dir, "warehouse_readings")


def range_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History lookups asked for by users."""
    return read_table(spark, tables_dir, "range_requests")
