"""Streaming readers for message logs.

Spark ships no Kafka connector in every deployment, so the default streaming
source is a directory of Parquet files with the log schema (a topic landed as
files).  ``fmt="kafka"`` with its options gives the broker source; its value
is decoded to text so the same plans apply.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlog.sources.tables import LOG_SCHEMA


def read_log_stream(
    spark: SparkSession,
    path: str | None = None,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """A streaming DataFrame ``(topic, partition, offset, timestamp, key, value)``."""
    reader = spark.readStream.format(fmt)
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    if fmt == "kafka":
        raw = reader.load()
        return raw.select(
            "topic",
            "partition",
            "offset",
            "timestamp",
            F.col("key").cast("string").alias("key"),
            F.col("value").cast("string").alias("value"),
        )
    reader = reader.schema(LOG_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path)
