"""An archive of the message logs that outlives the broker's retention.

The archive holds each record once, under its topic and UTC arrival day, with all columns as
sent.  Jobs read it in place of a log and find the same records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlog.functions.times import utc_date
from fleetlog.operators.joins import bounded_broadcast
from fleetlog.operators.logs import RECORD_ID, distinct_records
from fleetlog.session import new_work_dir
from fleetlog.sinks.files import exists
from fleetlog.sinks.tables import MAX_TOUCHED_PARTITIONS, read_stored, write_partitioned
from fleetlog.sources.tables import LOG_SCHEMA, envelope_log, record_log

ARCHIVE_PARTITIONS = ["topic", "arrival_day"]
ARCHIVE_SCHEMA = T.StructType([*LOG_SCHEMA.fields, T.StructField("arrival_day", T.DateType())])


def archive_log(spark: SparkSession, log: DataFrame, archive: str) -> None:
    """Add the records of ``log`` that the archive lacks.

    Only the topics and days of the log are looked up.  Archiving again, or an export that
    overlaps with earlier ones, adds nothing; nor does a run that follows one that broke off.
    One writer per archive is assumed.
    """
    rows = distinct_records(log.select(*LOG_SCHEMA.fieldNames())).withColumn("arrival_day", utc_date(F.col("timestamp")))
    if exists(spark, archive):
        days = log.select("topic", utc_date(F.col("timestamp")).alias("arrival_day")).distinct()
        known = read_stored(spark, archive, ARCHIVE_SCHEMA).select(*RECORD_ID, "arrival_day")
        known = known.join(bounded_broadcast(days, MAX_TOUCHED_PARTITIONS), ARCHIVE_PARTITIONS, "left_semi")
        rows = rows.join(known, [*RECORD_ID, "arrival_day"], "left_anti")
    write_partitioned(rows.select(*ARCHIVE_SCHEMA.fieldNames()), archive, ARCHIVE_PARTITIONS, ["partition", "offset"], append=True)


def read_archive(spark: SparkSession, archive: str) -> DataFrame:
    """The archived records as a log, for any job that reads one."""
    return read_stored(spark, archive, ARCHIVE_SCHEMA).select(*LOG_SCHEMA.fieldNames())


def archive_contents(spark: SparkSession, archive: str) -> DataFrame:
    """Records, records without a value and bytes of values per topic and arrival day."""
    return read_stored(spark, archive, ARCHIVE_SCHEMA).groupBy(*ARCHIVE_PARTITIONS).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("value").isNull()).alias("null_values"),
        F.coalesce(F.sum(F.octet_length("value")), F.lit(0)).cast("bigint").alias("value_bytes"),
    )


def topic_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive both topics; return what the archive holds per topic and arrival day."""
    archive = new_work_dir(spark, "archive")
    for log in (envelope_log, record_log):
        archive_log(spark, log(spark, tables_dir), archive)
    return archive_contents(spark, archive)
