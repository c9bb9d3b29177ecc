"""Message-log basics: record identity, arrival order and copy removal."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RECORD_ID = ["topic", "partition", "offset"]
ARRIVAL_COLUMNS = ["arrival_ts", "arrival_partition", "arrival_offset", "arrival_topic"]


def distinct_records(log: DataFrame) -> DataFrame:
    """One row per ``(topic, partition, offset)``.

    Rows of a log that are equal on the identity are whole copies of one
    record, so any frame whose columns are derived from single records
    (including the identity) loses its copies by plain ``distinct``.  That is
    a hash aggregation on the row, combined map-side, with no sort; it
    shuffles on the full identity, which spreads evenly even when one
    partition or key carries a large share of the traffic.
    """
    return log.distinct()


def evenly_spread(log: DataFrame) -> DataFrame:
    """The same records, spread over tasks whichever files or topic partitions hold them.

    A slice of a log by arrival lies in few of the log's files, whose tasks alone would parse it.
    """
    return log.repartition(*RECORD_ID)


def records_id(log: DataFrame) -> int:
    """A number that changes whenever the set of records in ``log`` does.

    Names what a job stores about a batch, so that a retry finds it again and
    different records never do.
    """
    record = F.xxhash64(*RECORD_ID)
    parts = (F.count(F.lit(1)), F.bit_xor(record), F.sum(F.pmod(record, F.lit(1 << 31))))
    return log.agg(F.xxhash64(*parts).bitwiseAND(F.lit((1 << 63) - 1))).first()[0]


def with_arrival(df: DataFrame) -> DataFrame:
    """Carry the arrival order ``(timestamp, partition, offset, topic)`` as columns.

    Ties between two messages are decided by the later arrival, and the order is
    stored with each winning row so any cut into batches decides ties alike.
    """
    return df.select(
        "*",
        F.col("timestamp").alias("arrival_ts"),
        F.col("partition").alias("arrival_partition"),
        F.col("offset").alias("arrival_offset"),
        F.col("topic").alias("arrival_topic"),
    )


def arrival_order() -> list[Column]:
    """Ordering columns of arrival, most significant first."""
    return [F.col(c) for c in ARRIVAL_COLUMNS]


def with_computed(df: DataFrame, **columns: Column) -> DataFrame:
    """Add ``columns`` computed exactly once per row.

    The optimizer pushes a filter below the projection that defines the
    columns it tests, and does so by copying each column's expression into the
    filter; a JSON parse referenced ten times would then run ten times per
    record.  Producing the columns from a one-row generator keeps later filters
    on the generated attributes, so each expression is evaluated once.
    """
    row = F.struct(*[expr.alias(name) for name, expr in columns.items()])
    return df.select("*", F.inline(F.array(row)))
