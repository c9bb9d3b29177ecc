"""Data-quality jobs: the rejects of every consuming job, and their daily summary.

Each log is classified in one pass: the history topic for the ``history``
job, the collection topic for the ``position`` and ``profile`` jobs at once.
Copies of a record are removed on its identity after classification, on a
narrow projection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlog.functions.fields import field, split_fields
from fleetlog.operators.envelopes import classify_envelopes
from fleetlog.operators.leaves import leaf_census
from fleetlog.operators.logs import RECORD_ID, distinct_records
from fleetlog.operators.records import classify_record_jobs, filter_data_code
from fleetlog.session import new_work_dir
from fleetlog.sinks.rejects import REJECT_COLUMNS, write_rejects
from fleetlog.sources.tables import envelope_log, record_log


def outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(job, topic, partition, offset, value, status, reason)`` for every job and distinct record."""
    env = classify_envelopes(envelope_log(spark, tables_dir).select(*RECORD_ID, "timestamp", "value")).select(
        F.lit("history").alias("job"), *RECORD_ID, "value", "status", "reason"
    )
    rec = classify_record_jobs(record_log(spark, tables_dir).select(*RECORD_ID, "timestamp", "value"))
    rec = rec.select(*RECORD_ID, "value", F.explode("jobs").alias("v")).select(
        F.col("v.job").alias("job"), *RECORD_ID, "value", F.col("v.status").alias("status"), F.col("v.reason").alias("reason")
    )
    return env.unionByName(rec)


def all_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rejected record of every job, one row per job and record."""
    rej = outcomes(spark, tables_dir).where(F.col("status") == "rejected")
    # Every column derives from the job and one record, so copies are whole-row equal.
    return rej.select(*REJECT_COLUMNS).distinct()


def reject_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the rejects table of all jobs and return it."""
    root = new_work_dir(spark, "rejects")
    write_rejects(all_rejects(spark, tables_dir), root, "all", "full")
    return spark.read.parquet(f"{root}/job=all/batch=full").select(*REJECT_COLUMNS)


def reject_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected records per job and reason, next to the records each job examined.

    A job examines every record of its topic except those it drops by type
    (the profile job looks at device-message records only).
    """
    v = outcomes(spark, tables_dir).select("job", *RECORD_ID, "status", "reason").distinct()
    examined = v.where((F.col("job") == "history") | (F.col("status") != "dropped"))
    per_reason = examined.groupBy("job", "topic", "reason").agg(F.count(F.lit(1)).alias("n"))
    # One row per job, topic and reason: the job total is a window over a small table.
    read = F.sum("n").over(Window.partitionBy("job", "topic"))
    out = per_reason.select("job", "topic", "reason", F.col("n").alias("rejected"), read.alias("read"))
    return out.where(F.col("reason").isNotNull()).select(
        "job", "topic", "reason", "rejected", "read", (F.col("rejected") / F.col("read")).alias("share")
    )


def json_leaf_census(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which JSON fields producers send on both topics, at any depth, with type, counts and first and last arrival."""
    payload = field(split_fields(F.col("value")), "payload")
    logs = envelope_log(spark, tables_dir).select(*RECORD_ID, "timestamp", F.col("value").alias("document"))
    messages = filter_data_code(record_log(spark, tables_dir)).select(*RECORD_ID, "timestamp", payload.alias("document"))
    return leaf_census(distinct_records(logs.unionByName(messages)))
