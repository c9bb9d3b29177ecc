"""Consumer offsets: end marks, the ledger merge, resume reads and lag.

Every aggregation first removes copies on the full record identity, which
spreads evenly over tasks; the per-partition aggregation that follows then
combines map-side, so a hot topic partition never lands whole in one task.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlog.operators.joins import bounded_broadcast
from fleetlog.operators.logs import RECORD_ID

LEDGER_KEY = ["group_id", "topic", "partition"]
EARLIEST = -2


def partition_bounds(log: DataFrame) -> DataFrame:
    """Per ``(topic, partition)``: first and last offset, distinct records, rows."""
    rows = log.groupBy("topic", "partition", "offset").agg(F.count(F.lit(1)).alias("__rows"))
    return rows.groupBy("topic", "partition").agg(
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.count(F.lit(1)).alias("records"),
        F.sum("__rows").alias("rows"),
    )


def offset_marks(log: DataFrame) -> DataFrame:
    """The exclusive end offset of each partition, counting every record."""
    return partition_bounds(log.select(*RECORD_ID)).select(
        "topic", "partition", (F.col("max_offset") + 1).alias("next_offset"), "records"
    )


def merge_ledger(ledger: DataFrame, updates: DataFrame) -> DataFrame:
    """Replace or add the ledger rows named by ``updates``; others stay."""
    u = updates.select(*LEDGER_KEY, F.col("until_offset").alias("__new"))
    return ledger.join(u, LEDGER_KEY, "full_outer").select(
        *LEDGER_KEY, F.coalesce(F.col("__new"), F.col("until_offset")).alias("until_offset")
    )


def group_ledger(ledger: DataFrame, group_id: str) -> DataFrame:
    """The stored next offsets of one consumer group (exact, case-sensitive)."""
    return ledger.where(F.col("group_id") == group_id).select("topic", "partition", "until_offset")


def resume(log: DataFrame, ledger: DataFrame, group_id: str) -> DataFrame:
    """Records a group has not processed yet.

    Stored partitions are read from their next offset (a stored offset below
    the first one reads the whole partition, one at or past the end reads
    nothing); partitions without a row are read from the start.  The group's
    ledger has one row per topic partition, so it is broadcast behind a size
    check.
    """
    marks = bounded_broadcast(group_ledger(ledger, group_id))
    joined = log.join(marks, ["topic", "partition"], "left")
    return joined.where(F.col("until_offset").isNull() | (F.col("offset") >= F.col("until_offset"))).drop("until_offset")


def consumed(log: DataFrame, ledger: DataFrame, group_id: str) -> DataFrame:
    """Records a group has processed: those below its stored next offsets."""
    marks = bounded_broadcast(group_ledger(ledger, group_id))
    return log.join(marks, ["topic", "partition"]).where(F.col("offset") < F.col("until_offset")).drop("until_offset")


def for_groups(bounds: DataFrame, groups: list[str]) -> DataFrame:
    """Partition bounds of one log, repeated for each consumer group that reads it."""
    return bounds.withColumn("group_id", F.explode(F.array(*[F.lit(g) for g in groups])))


def starting_offsets(group_bounds: DataFrame, ledger: DataFrame) -> DataFrame:
    """Starting offset per group and partition for a new stream (-2 = earliest).

    ``group_bounds`` has one row per group and partition of the topic it reads
    (see :func:`for_groups`); every such partition is named.
    """
    parts = group_bounds.select("group_id", "topic", "partition", "min_offset")
    joined = parts.join(ledger, LEDGER_KEY, "left")
    start = F.when(
        F.col("until_offset").isNotNull() & (F.col("until_offset") >= F.col("min_offset")), F.col("until_offset")
    ).otherwise(F.lit(EARLIEST).cast("bigint"))
    return joined.select(*LEDGER_KEY, start.alias("starting_offset"))


def kafka_starting_offsets(seed: DataFrame, group_id: str) -> str:
    """The ``startingOffsets`` option of Spark's Kafka source for one group.

    ``seed`` is the output of :func:`starting_offsets`; it has one row per topic
    partition, so collecting it is bounded by the topic's partition count.
    Every partition is named; -2 means earliest.
    """
    rows = seed.where(F.col("group_id") == group_id).select("topic", "partition", "starting_offset").collect()
    spec: dict[str, dict[str, int]] = {}
    for r in rows:
        spec.setdefault(r.topic, {})[str(r.partition)] = int(r.starting_offset)
    return json.dumps(spec, sort_keys=True)


def consumer_lag(bounds: DataFrame, ledger: DataFrame) -> DataFrame:
    """Lag of every group on every partition of each topic it has a ledger row for."""
    group_topics = ledger.select("group_id", "topic").distinct()
    parts = bounds.select("topic", "partition", F.col("min_offset").alias("first_offset"), (F.col("max_offset") + 1).alias("end_offset"))
    rows = parts.join(group_topics, "topic").join(
        ledger.withColumnRenamed("until_offset", "committed"), LEDGER_KEY, "left"
    )
    read_from = F.when(F.col("committed").isNull(), F.col("first_offset")).otherwise(
        F.greatest(F.col("committed"), F.col("first_offset"))
    )
    lag = F.greatest(F.col("end_offset") - read_from, F.lit(0).cast("bigint"))
    return rows.select(*LEDGER_KEY, "first_offset", "end_offset", "committed", lag.alias("lag"))

