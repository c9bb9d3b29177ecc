"""A live board of all devices, kept in streaming state over both topics.

The state is one row per device, so it grows with the fleet and not with the topics.  Each
value on the board is a maximum over the device's records: late, resent and reordered records
lead to the same board, however the stream is cut into batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from fleetlog.operators.envelopes import classify_envelopes
from fleetlog.operators.logs import arrival_order
from fleetlog.operators.records import position_candidates
from fleetlog.plans.devices import BUCKET, DEFAULT_BUCKETS, device_bucket
from fleetlog.sinks.tables import publish_staged, read_stored, upsert_partitions
from fleetlog.streaming.jobs import Hook

BOARD_TRIGGER = "10 seconds"
PLACE = ["device_time", "longitude", "latitude"]
BOARD_SCHEMA = T.StructType(
    [
        T.StructField("device_id", T.StringType()),
        T.StructField("last_seen", T.TimestampType()),
        T.StructField("last_reading", T.TimestampType()),
        T.StructField("device_time", T.TimestampType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField(BUCKET, T.IntegerType()),
    ]
)


class BoardTables:
    """Locations of one board: the board itself, the changes of each batch, staging."""

    def __init__(self, root: str, buckets: int = DEFAULT_BUCKETS):
        self.root = root.rstrip("/")
        self.board = f"{self.root}/board"
        self.changes = f"{self.root}/changes"
        self.staging = f"{self.root}/staging"
        self.buckets = buckets


def board_rows(envelopes: DataFrame, records: DataFrame) -> DataFrame:
    """One row per device heard from on either topic; works on streams and on tables.

    ``last_seen`` is the newest arrival of any of its messages, ``last_reading`` the newest event
    time of its history readings, and the place that of its newest position record.
    """
    heard = classify_envelopes(envelopes).where("parsed AND device_id != ''")
    heard = heard.select("device_id", "timestamp", F.when(F.col("status") == "kept", F.col("event_time")).alias("event_time"))
    placed = position_candidates(records).select(
        "device_id", "timestamp", F.struct(*PLACE).alias("place"), F.struct("device_time", *arrival_order()).alias("newness")
    )
    rows = heard.unionByName(placed, allowMissingColumns=True).groupBy("device_id").agg(
        F.max("timestamp").alias("last_seen"),
        F.max("event_time").alias("last_reading"),
        F.max_by("place", "newness").alias("place"),
    )
    return rows.select("device_id", "last_seen", "last_reading", *[F.col(f"place.{name}").alias(name) for name in PLACE])


def start_device_board(
    spark: SparkSession,
    envelopes: DataFrame,
    records: DataFrame,
    tables: BoardTables,
    checkpoint: str,
    trigger: str = BOARD_TRIGGER,
    after_data_write: Hook | None = None,
) -> StreamingQuery:
    """Keep the board current from the streams of both topics.

    Each batch sends out the devices that it changed, as ``changes/epoch=<batch>``, and puts them on
    the board.  A batch that runs again after a failure writes the same rows.  The state lives in
    ``checkpoint``; a new checkpoint reads the topics from the start and needs new ``tables``.
    """

    def process(batch: DataFrame, epoch_id: int) -> None:
        publish_staged(spark, tables.board, BOARD_SCHEMA, BUCKET, tables.staging)
        folder = f"{tables.changes}/epoch={epoch_id}"
        batch.withColumn(BUCKET, device_bucket(tables.buckets)).write.mode("overwrite").parquet(folder)
        changed = read_stored(spark, folder, BOARD_SCHEMA)

        def combine(board: DataFrame | None) -> DataFrame:
            if board is None:
                return changed
            return board.join(changed.select("device_id"), "device_id", "left_anti").unionByName(changed)

        upsert_partitions(
            spark, tables.board, BOARD_SCHEMA, BUCKET, changed.select(BUCKET), combine, tables.staging, ["device_id"],
            by_range=False, touched_bound=tables.buckets,
        )
        if after_data_write is not None:
            after_data_write(f"epoch-{epoch_id}")

    return (
        board_rows(envelopes, records)
        .writeStream.queryName("device_board")
        .outputMode("update")
        .foreachBatch(process)
        .trigger(processingTime=trigger)
        .option("checkpointLocation", checkpoint)
        .start()
    )


def read_board(spark: SparkSession, tables: BoardTables) -> DataFrame:
    """The board as of the last finished batch."""
    return read_stored(spark, tables.board, BOARD_SCHEMA).drop(BUCKET)
