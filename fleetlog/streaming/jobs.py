"""Streaming ingest, state and count jobs over message-log streams."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from fleetlog.functions.times import utc_date, utc_hour_start
from fleetlog.operators.envelopes import IDENTITY, accepted_readings
from fleetlog.operators.logs import RECORD_ID, distinct_records, evenly_spread, records_id
from fleetlog.operators.offsets import resume
from fleetlog.plans.devices import StateKind, StateTables, merge_batch, seed_state
from fleetlog.plans.history import HISTORY_GROUP, HistoryTables, ingest_batch
from fleetlog.sinks.files import is_complete
from fleetlog.sinks.ledger import LedgerStore
from fleetlog.sinks.tables import read_stored, stage_once, upsert_partitions

HISTORY_TRIGGER = "5 seconds"
STATE_TRIGGER = "60 seconds"

Hook = Callable[[str], None]


def _start(stream: DataFrame, process, checkpoint: str, trigger: str, name: str) -> StreamingQuery:
    return (
        stream.writeStream.queryName(name)
        .foreachBatch(process)
        .trigger(processingTime=trigger)
        .option("checkpointLocation", checkpoint)
        .start()
    )


def unread_records(spark: SparkSession, log_stream: DataFrame, ledger: str, group: str, checkpoint: str) -> DataFrame:
    """The stream without the records that ``group`` had processed when ``checkpoint`` was new.

    The ledger moves on while the stream runs, so the offsets it starts from are kept
    beside the checkpoint, and a restart skips the same records.  A Kafka source can be
    started at those offsets itself, see ``kafka_starting_offsets``.
    """
    stored = LedgerStore(spark, ledger).read().where(F.col("group_id") == group)
    return resume(log_stream, stage_once(stored, f"{checkpoint.rstrip('/')}-starting-offsets"), group)


def start_history_stream(
    spark: SparkSession,
    log_stream: DataFrame,
    tables: HistoryTables,
    checkpoint: str,
    trigger: str = HISTORY_TRIGGER,
    after_data_write: Hook | None = None,
    from_ledger: bool = False,
) -> StreamingQuery:
    """History ingest per micro-batch: rejects, readings, then offsets.

    Readings are appended, so a batch rewrites no stored file however many dates its late
    readings touch; ``read_appended_history`` returns the newest of each identity.  With
    ``from_ledger`` a new stream starts at the group's stored offsets.
    """
    if from_ledger:
        log_stream = unread_records(spark, log_stream, tables.ledger, HISTORY_GROUP, checkpoint)

    def process(batch: DataFrame, epoch_id: int) -> None:
        ingest_batch(
            spark, evenly_spread(batch), tables, f"epoch-{epoch_id}",
            after_data_write=after_data_write, monotonic_offsets=True, append=True,
        )

    return _start(log_stream, process, checkpoint, trigger, "history_stream")


def start_state_stream(
    spark: SparkSession,
    kind: StateKind,
    log_stream: DataFrame,
    cells: DataFrame,
    tables: StateTables,
    checkpoint: str,
    trigger: str = STATE_TRIGGER,
    after_data_write: Hook | None = None,
    from_ledger: bool = False,
) -> StreamingQuery:
    """Keep a position or profile table current; seeded once from stored cells.

    With ``from_ledger`` a new stream starts at the group's stored offsets.
    """
    if from_ledger:
        log_stream = unread_records(spark, log_stream, tables.ledger, kind.group, checkpoint)
    if not is_complete(spark, tables.table):
        seed_state(spark, kind, cells, tables)

    def process(batch: DataFrame, epoch_id: int) -> None:
        merge_batch(spark, kind, batch, tables, f"epoch-{epoch_id}", after_data_write, monotonic_offsets=True)

    return _start(log_stream, process, checkpoint, trigger, f"{kind.name}_stream")


class HourlyCountTables:
    """Accepted-reading log and hourly counts of one deployment."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")
        self.readings = f"{self.root}/readings"
        self.counts = f"{self.root}/counts"
        self.staging = f"{self.root}/staging"


READING_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("business_sys_id", T.StringType()),
        T.StructField("instruction_type", T.StringType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("data_code", T.StringType()),
        T.StructField("event_hour", T.LongType()),
        T.StructField("epoch", T.LongType()),
        T.StructField("event_date", T.DateType()),
    ]
)
COUNT_SCHEMA = T.StructType(
    [
        T.StructField("hour_start", T.TimestampType()),
        T.StructField("data_code", T.StringType()),
        T.StructField("records", T.LongType()),
        T.StructField("identities", T.LongType()),
        T.StructField("event_hour", T.LongType()),
        T.StructField("event_date", T.DateType()),
    ]
)
TOUCHED_SCHEMA = T.StructType([T.StructField("event_hour", T.LongType()), T.StructField("event_date", T.DateType())])


def event_hour(ts: F.Column) -> F.Column:
    """Whole UTC hours since the epoch."""
    return F.floor(F.unix_seconds(ts) / F.lit(3600)).cast("bigint")


def hourly_counts(readings: DataFrame) -> DataFrame:
    """Accepted records and distinct identities per UTC hour and data code."""
    rows = distinct_records(readings.select(*RECORD_ID, *IDENTITY))
    return rows.groupBy(utc_hour_start(F.col("event_time")).alias("hour_start"), "data_code").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct(*IDENTITY).alias("identities"),
    )


def start_hourly_counts(
    spark: SparkSession, log_stream: DataFrame, tables: HourlyCountTables, checkpoint: str, trigger: str = HISTORY_TRIGGER
) -> StreamingQuery:
    """Hourly reading counts by event time, exact under any lateness.

    Each micro-batch appends its accepted records to a reading log (one folder
    per set of records, written once, partitioned by event date and sorted by
    event hour), recomputes the counts of exactly the hours it touched from
    that log (date partitions pruned, other hours' row groups skipped), and
    upserts those hours into the counts table, keeping every other hour.
    """

    def process(batch: DataFrame, epoch_id: int) -> None:
        acc = accepted_readings(evenly_spread(batch)).select(
            *RECORD_ID,
            *IDENTITY,
            event_hour(F.col("event_time")).alias("event_hour"),
            utc_date(F.col("event_time")).alias("event_date"),
        )
        folder = f"{tables.readings}/epoch={records_id(batch)}"
        if not is_complete(spark, folder):
            acc.sortWithinPartitions("event_hour").write.mode("overwrite").partitionBy("event_date").parquet(folder)
        # Hours touched by this batch: one row per hour, a bounded list.
        touched = spark.read.schema(TOUCHED_SCHEMA).parquet(folder).distinct().collect()
        if not touched:
            return
        hours = sorted({r.event_hour for r in touched})
        dates = sorted({r.event_date for r in touched})
        stored = spark.read.schema(READING_SCHEMA).option("basePath", tables.readings).parquet(tables.readings)
        readings = stored.where(F.col("event_date").isin(dates) & F.col("event_hour").isin(hours))
        fresh = hourly_counts(readings).select(
            "*", event_hour(F.col("hour_start")).alias("event_hour"), utc_date(F.col("hour_start")).alias("event_date")
        )

        def combine(existing: DataFrame | None) -> DataFrame:
            if existing is None:
                return fresh
            return existing.where(~F.col("event_hour").isin(hours)).unionByName(fresh)

        date_rows = spark.createDataFrame([(d,) for d in dates], "event_date date")
        upsert_partitions(
            spark, tables.counts, COUNT_SCHEMA, "event_date", date_rows, combine,
            tables.staging, ["hour_start", "data_code"], touched_bound=len(dates),
        )

    return _start(log_stream, process, checkpoint, trigger, "hourly_reading_counts")


def read_counts(spark: SparkSession, tables: HourlyCountTables) -> DataFrame:
    """The hourly counts kept by :func:`start_hourly_counts`."""
    return read_stored(spark, tables.counts, COUNT_SCHEMA).select("hour_start", "data_code", "records", "identities")
