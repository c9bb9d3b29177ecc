"""The rejects table: malformed records kept with the reason they were set aside.

Rejects are written once per job and batch: replaying a batch whose rejects
are already committed leaves them as they are instead of adding copies, and
an uncommitted leftover of a failed attempt is replaced.  Different batches that
share records each write them; a record's identity tells such copies.  A record that
was repaired and taken in later is released: its rejects row stays where it is, and
readers of the quarantine no longer see it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlog.operators.logs import RECORD_ID, records_id
from fleetlog.sinks.files import exists, is_complete
from fleetlog.sources.tables import LOG_SCHEMA

REJECT_COLUMNS = ["job", "topic", "partition", "offset", "value", "reason"]
#: What a job's rejects hold to be taken in later: the log record but for its key, and the reason.
STORED_SCHEMA = T.StructType([f for f in LOG_SCHEMA if f.name != "key"] + [T.StructField("reason", T.StringType())])


def reject_rows(classified: DataFrame, job: str) -> DataFrame:
    """The rejected records of a classified log, in rejects-table shape."""
    return classified.where(F.col("status") == "rejected").select(
        F.lit(job).alias("job"), "topic", "partition", "offset", "value", "reason", "timestamp"
    )


def write_rejects(rejects: DataFrame, root: str, job: str, batch: str) -> str:
    """Write one batch of ``job``'s rejects; returns the folder written."""
    path = f"{root.rstrip('/')}/job={job}/batch={batch}"
    if not is_complete(rejects.sparkSession, path):
        rejects.write.mode("overwrite").parquet(path)
    return path


def read_rejects(spark: SparkSession, root: str, job: str) -> DataFrame:
    """The records of ``job`` still in quarantine, each once, with their arrival ``timestamp``."""
    root = root.rstrip("/")
    waiting = spark.read.schema(STORED_SCHEMA).parquet(f"{root}/job={job}").distinct()
    released = f"{root}/released/job={job}"
    if not exists(spark, released):
        return waiting
    done = spark.read.schema(STORED_SCHEMA).parquet(released).select(*RECORD_ID)
    return waiting.join(done, RECORD_ID, "left_anti")


def release(records: DataFrame, root: str, job: str) -> None:
    """Take ``records`` of ``job`` out of quarantine, after they were stored elsewhere."""
    path = f"{root.rstrip('/')}/released/job={job}/batch={records_id(records):x}"
    if not is_complete(records.sparkSession, path):
        records.select(*RECORD_ID).write.mode("overwrite").parquet(path)


def quarantine(classified: DataFrame, job: str) -> tuple[DataFrame, DataFrame]:
    """Split ``job``'s classified log into kept records and rejects-table rows.

    Records the job drops by type (not its message type) are in neither; kept,
    dropped and rejected records add up to the input.
    """
    return classified.where(F.col("status") == "kept"), reject_rows(classified, job)
