"""Offset and traffic reports over the message logs, and the offset ledger job.

``offset_commit`` runs the three ingest jobs over their whole topics; each
writes its data, then replaces its group's rows in the shared ledger, so the
ledger never points past data that was not written.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlog.functions.fields import REQUIRED_FIELDS, field, split_fields
from fleetlog.functions.times import utc_date
from fleetlog.operators.envelopes import parse_envelopes
from fleetlog.operators.joins import bounded_broadcast
from fleetlog.operators.logs import RECORD_ID, distinct_records
from fleetlog.operators.offsets import (
    consumer_lag as lag_of,
    for_groups,
    group_ledger,
    offset_marks as marks_of,
    partition_bounds,
    resume,
    starting_offsets,
)
from fleetlog.plans.devices import POSITIONS, PROFILES, StateTables, merge_batch
from fleetlog.plans.history import HISTORY_GROUP, HistoryTables, ingest_batch
from fleetlog.session import checkpoint_root, new_work_dir
from fleetlog.sinks.ledger import LedgerStore
from fleetlog.sources.tables import envelope_log, offset_ledger, record_log, state_cells

POSITION_GROUP = POSITIONS.group
PROFILE_GROUP = PROFILES.group


def _both_logs(spark: SparkSession, tables_dir: str, *cols: str) -> DataFrame:
    return envelope_log(spark, tables_dir).select(*cols).unionByName(record_log(spark, tables_dir).select(*cols))


def offset_marks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exclusive end offset and distinct records of every topic partition."""
    return marks_of(_both_logs(spark, tables_dir, *RECORD_ID))


def offset_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offsets missing between the first and last offset of each partition."""
    b = partition_bounds(_both_logs(spark, tables_dir, *RECORD_ID))
    return b.select(
        "topic",
        "partition",
        "min_offset",
        "max_offset",
        "records",
        (F.col("max_offset") - F.col("min_offset") + 1 - F.col("records")).alias("missing"),
        (F.col("rows") - F.col("records")).alias("duplicated"),
    )


def partition_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records, key spread and arrival span per partition, with its share of the topic.

    Distinct records are counted per (partition, key) first, which combines
    map-side even for a hot key, and then per partition.
    """
    rows = distinct_records(_both_logs(spark, tables_dir, *RECORD_ID, "key", "timestamp"))
    per_key = rows.groupBy("topic", "partition", "key").agg(
        F.count(F.lit(1)).alias("n"), F.min("timestamp").alias("lo"), F.max("timestamp").alias("hi")
    )
    per_part = per_key.groupBy("topic", "partition").agg(
        F.sum("n").alias("records"),
        F.coalesce(F.sum(F.when(F.col("key").isNull(), F.col("n"))), F.lit(0)).alias("null_keys"),
        F.count("key").alias("distinct_keys"),
        F.min("lo").alias("first_arrival"),
        F.max("hi").alias("last_arrival"),
    )
    # One row per topic partition: the topic total is a window over a small table.
    share = F.col("records") / F.sum("records").over(Window.partitionBy("topic"))
    return per_part.select("topic", "partition", "records", share.alias("share"), "null_keys", "distinct_keys", "first_arrival", "last_arrival")


def duplicate_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic: records, distinct value texts and how many records are resends.

    Texts are compared by their 128-bit MD5 digest, so only digests cross the
    network.
    """
    logs = _both_logs(spark, tables_dir, *RECORD_ID, "value").where(F.col("value").isNotNull())
    rows = distinct_records(logs.select(*RECORD_ID, F.md5("value").alias("text")))
    per_value = rows.groupBy("topic", "text").agg(F.count(F.lit(1)).alias("copies"))
    out = per_value.groupBy("topic").agg(
        F.sum("copies").alias("records"),
        F.count(F.lit(1)).alias("distinct_values"),
        F.count(F.when(F.col("copies") >= 2, 1)).alias("repeated_values"),
        F.max("copies").alias("max_copies"),
    )
    return out.select("topic", "records", "distinct_values", (F.col("records") - F.col("distinct_values")).alias("resent"), "repeated_values", "max_copies")


def consumer_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each consumer group is behind on each partition of its topics."""
    bounds = partition_bounds(_both_logs(spark, tables_dir, *RECORD_ID))
    return lag_of(bounds, offset_ledger(spark, tables_dir))


GROUP_TO_READ = "position-merger"


def group_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored next offsets of the position-merger group."""
    return group_ledger(offset_ledger(spark, tables_dir), GROUP_TO_READ)


def resume_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of the history topic that ts-history-writer has not processed yet."""
    log = envelope_log(spark, tables_dir).select(*RECORD_ID, "timestamp", "value")
    return distinct_records(resume(log, offset_ledger(spark, tables_dir), HISTORY_GROUP))


def starting_offsets_seed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Starting offsets of a new stream for each ingest group, every partition named.

    ts-history-writer reads the history topic; position-merger and
    profile-merger read the collection topic.
    """
    env = for_groups(partition_bounds(envelope_log(spark, tables_dir).select(*RECORD_ID)), [HISTORY_GROUP])
    rec = for_groups(partition_bounds(record_log(spark, tables_dir).select(*RECORD_ID)), [POSITION_GROUP, PROFILE_GROUP])
    return starting_offsets(env.unionByName(rec), offset_ledger(spark, tables_dir))


def run_ingest_jobs(spark: SparkSession, tables_dir: str, root: str) -> LedgerStore:
    """Run history ingest, position merge and profile merge over their whole topics.

    The three jobs share one ledger; each commits its group's offsets after its
    own data write.
    """
    ledger = LedgerStore(spark, f"{root}/ledger")
    ledger.replace(offset_ledger(spark, tables_dir))
    envelopes, records, cells = envelope_log(spark, tables_dir), record_log(spark, tables_dir), state_cells(spark, tables_dir)

    history = HistoryTables(f"{root}/history-job")
    history.ledger = ledger.root
    ingest_batch(spark, envelopes, history, "full")
    for kind in (POSITIONS, PROFILES):
        tables = StateTables(f"{root}/{kind.name}-job")
        tables.ledger = ledger.root
        merge_batch(spark, kind, records, tables, "full", seed=kind.stored(cells))
    return ledger


def offset_commit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ledger after the three ingest jobs consumed their whole topics."""
    return run_ingest_jobs(spark, tables_dir, new_work_dir(spark, "offset-commit")).read()


GROUP_BATCHES = 3


def unread_ranges(bounds: DataFrame, ledger: DataFrame, group: str) -> DataFrame:
    """What ``group`` has yet to read: ``topic``, ``partition``, ``low`` and the exclusive ``high``.

    It reads the topics that it has any ledger row for, new partitions from their start.  A
    stored offset outside the partition counts as its nearest end.
    """
    stored = group_ledger(ledger, group)
    ours = bounds.join(stored.select("topic").distinct(), "topic", "left_semi").join(stored, ["topic", "partition"], "left")
    high = F.col("max_offset") + 1
    low = F.least(F.greatest("until_offset", "min_offset"), high)
    return ours.select("topic", "partition", low.alias("low"), high.alias("high"))


def consume(
    log: DataFrame, ranges: DataFrame, ledger: LedgerStore, group: str, work: Callable[[DataFrame, int], None],
    batches: int = GROUP_BATCHES,
) -> None:
    """Hand the unread ``ranges`` of ``log`` to ``work`` in batches of equal offset ranges.

    The group's next offsets are stored after each batch, once ``work`` has returned.
    """
    edge = "low + (high - low) * {} DIV {}".format
    for number in range(batches):
        parts = ranges.selectExpr("topic", "partition", f"{edge(number, batches)} AS low", f"{edge(number + 1, batches)} AS high")
        read = log.join(bounded_broadcast(parts), ["topic", "partition"]).where("offset >= low AND offset < high")
        work(read.drop("low", "high"), number)
        ledger.commit(parts.select(F.lit(group).alias("group_id"), "topic", "partition", F.col("high").alias("until_offset")))


def concurrent_offset_commits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shared ledger after every consumer group read its topics to the end, all at the same time.

    Each group's job writes how many records of each partition it read, then its offsets.
    """
    root = new_work_dir(spark, "consumer-groups")
    store = LedgerStore(spark, f"{root}/ledger")
    store.replace(offset_ledger(spark, tables_dir))
    log = _both_logs(spark, tables_dir, *RECORD_ID)
    bounds = partition_bounds(log).checkpoint()  # one row per partition, read by every group
    ledger = store.read()
    # As many jobs as groups: the ledger holds a few rows for each.
    groups = [row[0] for row in ledger.select("group_id").distinct().orderBy("group_id").collect()]

    def run(place: int) -> None:
        def count(batch: DataFrame, number: int) -> None:
            marks_of(batch).write.parquet(f"{root}/job-{place}/batch-{number}")

        consume(log, unread_ranges(bounds, ledger, groups[place]).checkpoint(), store, groups[place], count)

    if groups:
        with ThreadPoolExecutor(len(groups)) as jobs:
            list(jobs.map(inheritable_thread_target(spark)(run), range(len(groups))))
    return store.read()


HEAVY_SHARE = 0.01


def heavy_devices_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Message keys that send more than 1% of all keyed records.

    Counting per key is an aggregation with map-side combine, so a hot key
    costs one partial row per task; the total is a scalar subquery.
    """
    checkpoint_root(spark)
    rows = distinct_records(_both_logs(spark, tables_dir, *RECORD_ID, "key").where(F.col("key").isNotNull()))
    # One row per key, cut from its lineage so the total below reads it
    # instead of recounting the logs.
    per_key = rows.groupBy("key").agg(F.count(F.lit(1)).alias("messages")).checkpoint()
    total = per_key.select(F.sum("messages")).scalar()
    return per_key.where(F.col("messages") > total * F.lit(HEAVY_SHARE)).select(
        "key", "messages", (F.col("messages") / total).alias("share")
    )


DISTINCT_RSD = 0.01


def distinct_devices_daily_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct device ids heard from per UTC arrival day (HyperLogLog++)."""
    env = parse_envelopes(envelope_log(spark, tables_dir).select("timestamp", "value"))
    env_ids = env.select(utc_date(F.col("timestamp")).alias("arrival_day"), "device_id")
    rec = record_log(spark, tables_dir)
    parts = split_fields(F.col("value"))
    rec_ids = rec.select(
        utc_date(F.col("timestamp")).alias("arrival_day"),
        F.when(F.size(parts) >= REQUIRED_FIELDS, field(parts, "device_id")).alias("device_id"),
    )
    ids = env_ids.unionByName(rec_ids).where(F.col("device_id").isNotNull() & (F.col("device_id") != ""))
    return ids.groupBy("arrival_day").agg(F.approx_count_distinct("device_id", DISTINCT_RSD).alias("devices"))
