"""Collection-topic jobs and reports: device positions and profiles.

``position_merge`` and ``profile_merge`` are the merge jobs: stored state is
read from wide-column cells, the topic's records are validated (rejects are
written with their reason), the newest row per device is chosen, the state
table is written one row per device, and the group's next offsets are stored
after the data.  State tables are partitioned by a hash bucket of the device
id, so a micro-batch rewrites only the buckets it touches.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlog.functions.fields import RECORD_FIELDS, field, field_count, is_device_msg, split_fields
from fleetlog.functions.times import SECONDS_PER_HOUR, utc_date, utc_literal, utc_text
from fleetlog.operators.cells import INFO_FAMILY, PROFILE_QUALIFIERS, cells_to_rows, rows_to_cells
from fleetlog.operators.logs import ARRIVAL_COLUMNS, RECORD_ID, distinct_records, records_id, with_arrival
from fleetlog.operators.offsets import offset_marks
from fleetlog.operators.records import (
    POSITION_COLUMNS,
    POSITION_VALUES,
    PROFILE_COLUMNS,
    PROFILE_VALUES,
    classify_positions,
    classify_profiles,
    position_candidates,
    profile_candidates,
)
from fleetlog.operators.state import (
    PROFILE_TABLE,
    TRACKING,
    merge_positions,
    merge_profiles,
    stored_positions,
    stored_profiles,
)
from fleetlog.session import checkpoint_root, new_work_dir
from fleetlog.sinks.ledger import LedgerStore
from fleetlog.sinks.rejects import reject_rows, write_rejects
from fleetlog.sinks.tables import read_stored, stage_once, upsert_partitions, write_partitioned
from fleetlog.operators.envelopes import accepted_readings
from fleetlog.sources.tables import envelope_log, offset_ledger, record_log, state_cells

POSITION_GROUP = "position-merger"
PROFILE_GROUP = "profile-merger"
# Hash buckets of a state table: a micro-batch rewrites only the buckets it
# touches.  Size it so one bucket holds a few hundred MB of state.
DEFAULT_BUCKETS = 16
BUCKET = "bucket"

_TYPES = {
    "device_id": T.StringType(),
    "device_time": T.TimestampType(),
    "service_time": T.TimestampType(),
    "longitude": T.DoubleType(),
    "latitude": T.DoubleType(),
    "from_log": T.BooleanType(),
    "arrival_ts": T.TimestampType(),
    "arrival_partition": T.IntegerType(),
    "arrival_offset": T.LongType(),
    "arrival_topic": T.StringType(),
    BUCKET: T.IntegerType(),
}


def _state_schema(values: list[str]) -> T.StructType:
    cols = ["device_id", *values, *TRACKING, BUCKET]
    return T.StructType([T.StructField(c, _TYPES.get(c, T.StringType())) for c in cols])


@dataclass(frozen=True)
class StateKind:
    """What distinguishes the position job from the profile job."""

    name: str
    group: str
    values: list[str]
    columns: list[str]
    classify: Callable[[DataFrame], DataFrame]
    merge: Callable[[DataFrame, DataFrame | None], DataFrame]
    stored: Callable[[DataFrame], DataFrame]

    @property
    def schema(self) -> T.StructType:
        return _state_schema(self.values)


POSITIONS = StateKind(
    "position", POSITION_GROUP, POSITION_VALUES, POSITION_COLUMNS, classify_positions, merge_positions, stored_positions
)
PROFILES = StateKind(
    "profile", PROFILE_GROUP, PROFILE_VALUES, PROFILE_COLUMNS, classify_profiles, merge_profiles, stored_profiles
)


def device_bucket(buckets: int) -> F.Column:
    """Hash bucket of the device id, the partition column of state tables."""
    return F.pmod(F.xxhash64(F.col("device_id")), F.lit(buckets)).cast("int")


class StateTables:
    """Locations of one state deployment: table, rejects, ledger, staging."""

    def __init__(self, root: str, buckets: int = DEFAULT_BUCKETS):
        self.root = root.rstrip("/")
        self.table = f"{self.root}/state"
        self.rejects = f"{self.root}/rejects"
        self.ledger = f"{self.root}/ledger"
        self.staging = f"{self.root}/staging"
        self.outcomes = f"{self.root}/outcomes"
        self.buckets = buckets


def seed_state(spark: SparkSession, kind: StateKind, cells: DataFrame, tables: StateTables) -> None:
    """Write the stored rows read from cells as the initial state table."""
    rows = kind.stored(cells).withColumn(BUCKET, device_bucket(tables.buckets))
    write_partitioned(rows.select(*kind.schema.fieldNames()), tables.table, BUCKET, ["device_id"], by_range=False)


def merge_batch(
    spark: SparkSession,
    kind: StateKind,
    batch: DataFrame,
    tables: StateTables,
    batch_id: str,
    after_data_write=None,
    monotonic_offsets: bool = False,
    seed: DataFrame | None = None,
) -> None:
    """Apply one batch of the collection topic to a state table.

    Rejects first, then the upsert of the touched buckets, then the group's
    offsets.  Re-running a batch gives the same tables: what is stored about it
    is named for its records, and the merge keeps the arrival order with each row.
    ``seed`` (stored rows, typed) stands in for the table when none exists yet,
    so a first run writes the table once.
    """
    # Split and classify once; rejects, candidates and offset marks all read
    # this narrow projection (message text is kept for rejected records only),
    # written once per batch to the shared file system.
    outcomes = kind.classify(batch).select(
        *RECORD_ID,
        "timestamp",
        "status",
        "reason",
        F.when(F.col("status") == "rejected", F.col("value")).alias("value"),
        "device_id",
        *kind.values,
    )
    records = f"{batch_id}-{records_id(batch):x}"
    outcomes = stage_once(outcomes, f"{tables.outcomes}/batch={records}")
    write_rejects(reject_rows(outcomes, kind.name), tables.rejects, kind.name, records)
    cand = with_arrival(outcomes.where(F.col("status") == "kept"))
    touched = cand.select(device_bucket(tables.buckets).alias(BUCKET))

    def combine(existing: DataFrame | None) -> DataFrame:
        merged = kind.merge(cand, existing if existing is not None else seed)
        return merged.withColumn(BUCKET, device_bucket(tables.buckets))

    upsert_partitions(
        spark, tables.table, kind.schema, BUCKET, touched, combine, tables.staging, ["device_id"],
        by_range=False, touched_bound=tables.buckets,
    )
    if after_data_write is not None:
        after_data_write(batch_id)
    marks = offset_marks(outcomes).select(
        F.lit(kind.group).alias("group_id"), "topic", "partition", F.col("next_offset").alias("until_offset")
    )
    LedgerStore(spark, tables.ledger).commit(marks, monotonic=monotonic_offsets)


def read_state(spark: SparkSession, kind: StateKind, tables: StateTables) -> DataFrame:
    """The public columns of a state table."""
    return read_stored(spark, tables.table, kind.schema).select(*kind.columns)


def run_state_merge(
    spark: SparkSession, kind: StateKind, log: DataFrame, cells: DataFrame, ledger: DataFrame, root: str
) -> StateTables:
    """Merge a whole log into the stored state read from cells, writing the table once."""
    tables = StateTables(root)
    LedgerStore(spark, tables.ledger).replace(ledger)
    merge_batch(spark, kind, log, tables, "full", seed=kind.stored(cells))
    return tables


def position_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the position merge job over the whole topic; return the position table."""
    tables = run_state_merge(
        spark, POSITIONS, record_log(spark, tables_dir), state_cells(spark, tables_dir),
        offset_ledger(spark, tables_dir), new_work_dir(spark, "positions"),
    )
    return read_state(spark, POSITIONS, tables)


def profile_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the profile merge job over the whole topic; return the profile table."""
    tables = run_state_merge(
        spark, PROFILES, record_log(spark, tables_dir), state_cells(spark, tables_dir),
        offset_ledger(spark, tables_dir), new_work_dir(spark, "profiles"),
    )
    return read_state(spark, PROFILES, tables)


def arrival_days(log: DataFrame) -> list[date]:
    """The UTC arrival days present in a log, ascending (one row per day)."""
    days = log.select(utc_date(F.col("timestamp")).alias("d")).distinct().orderBy("d")
    return [r.d for r in days.collect()]


def arrived_on(day: date) -> F.Column:
    """Records that arrived on a UTC day, as a timestamp range the scan can use."""
    start = utc_literal(f"{day.isoformat()} 00:00:00")
    end = utc_literal(f"{(day + timedelta(days=1)).isoformat()} 00:00:00")
    return (F.col("timestamp") >= start) & (F.col("timestamp") < end)


def fold_by_day(spark: SparkSession, kind: StateKind, log: DataFrame, cells: DataFrame, root: str) -> StateTables:
    """Apply a log to the stored state one UTC arrival day at a time.

    Each day's batch is merged into the table written by the previous day, so
    the final table equals a single merge of the whole log.
    """
    tables = StateTables(root)
    seed_state(spark, kind, cells, tables)
    for day in arrival_days(log):
        batch = log.where(arrived_on(day))
        merge_batch(spark, kind, batch, tables, day.isoformat())
    return tables


def position_batch_fold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positions after folding the topic into stored state day by day."""
    tables = fold_by_day(
        spark, POSITIONS, record_log(spark, tables_dir), state_cells(spark, tables_dir), new_work_dir(spark, "position-fold")
    )
    return read_state(spark, POSITIONS, tables)


# ---------------------------------------------------------------- in-plan state


def merged_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The position merge result as a plan (nothing written)."""
    return merge_positions(position_candidates(record_log(spark, tables_dir)), stored_positions(state_cells(spark, tables_dir)))


def merged_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The profile merge result as a plan (nothing written)."""
    return merge_profiles(profile_candidates(record_log(spark, tables_dir)), stored_profiles(state_cells(spark, tables_dir)))


def latest_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest position per device from the topic alone, with no stored state."""
    return merge_positions(position_candidates(record_log(spark, tables_dir)), None).select(*POSITION_COLUMNS)


def latest_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest profile per device from device-message records alone."""
    return merge_profiles(profile_candidates(record_log(spark, tables_dir)), None).select(*PROFILE_COLUMNS)


TOP_POSITIONS = 3


def recent_positions_top3(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three newest accepted position records of every device.

    Copies of one record share their whole sort key, so ``dense_rank`` gives
    them one rank; the limit is applied per map task before the shuffle, and
    copies are removed from the small ranked result.
    """
    cand = position_candidates(record_log(spark, tables_dir)).select(*RECORD_ID, *POSITION_COLUMNS, *ARRIVAL_COLUMNS)
    order = [F.col("device_time").desc(), *[F.col(c).desc() for c in ARRIVAL_COLUMNS]]
    w_rank = F.dense_rank().over(Window.partitionBy("device_id").orderBy(*order))
    ranked = cand.withColumn("rank", w_rank).where(F.col("rank") <= TOP_POSITIONS)
    out = ranked.select("device_id", F.col("rank").cast("int").alias("rank"), *RECORD_ID, *POSITION_VALUES)
    return out.dropDuplicates(["device_id", "rank"])


def clock_skew_by_device(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per device: how far its clock lags the platform clock (min, max, lower median)."""
    cand = position_candidates(record_log(spark, tables_dir)).where(F.col("service_time").isNotNull())
    skew = (F.unix_seconds(F.col("service_time")) - F.unix_seconds(F.col("device_time"))).alias("skew")
    rows = distinct_records(cand.select(*RECORD_ID, "device_id", skew))
    return rows.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("skew").alias("min_skew"),
        F.max("skew").alias("max_skew"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY skew)").cast("bigint").alias("median_skew"),
    )


def change_feed(merged: DataFrame, stored: DataFrame, values: list[str]) -> DataFrame:
    """Rows of ``merged`` that are new (``insert``) or differ NULL-safely from ``stored`` (``update``)."""
    old = stored.select("device_id", *[F.col(c).alias(f"__old_{c}") for c in values], F.lit(True).alias("__stored"))
    joined = merged.select("device_id", *values).join(old, "device_id", "left")
    changed = None
    for c in values:
        diff = ~F.col(c).eqNullSafe(F.col(f"__old_{c}"))
        changed = diff if changed is None else changed | diff
    change = F.when(F.col("__stored").isNull(), F.lit("insert")).when(changed, F.lit("update"))
    return joined.select("device_id", *values, change.alias("change")).where(F.col("change").isNotNull())


def position_change_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Devices inserted or updated by the position merge, relative to stored state."""
    stored = stored_positions(state_cells(spark, tables_dir))
    return change_feed(merged_positions(spark, tables_dir), stored, POSITION_VALUES)


def profile_change_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Devices inserted or updated by the profile merge, relative to stored profiles.

    Downstream firmware and routing consumers read only the devices whose
    location, router, firmware or protocol changed.
    """
    stored = stored_profiles(state_cells(spark, tables_dir))
    return change_feed(merged_profiles(spark, tables_dir), stored, PROFILE_VALUES)


def positions_without_fix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Devices whose current position has no usable coordinates."""
    merged = merged_positions(spark, tables_dir)
    return merged.where(F.col("longitude").isNull() | F.col("latitude").isNull()).select("device_id", "device_time", "service_time")


STALE_AFTER_SECONDS = 24 * SECONDS_PER_HOUR


def stale_devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Devices whose position is over a day older than the newest position of any device."""
    # One row per device, cut from its lineage so the newest time below reads
    # it instead of merging the topic again.
    checkpoint_root(spark)
    merged = merged_positions(spark, tables_dir).select("device_id", "device_time").checkpoint()
    newest = merged.select(F.max(F.unix_micros(F.col("device_time")))).scalar()
    behind = (newest - F.unix_micros(F.col("device_time"))) / F.lit(1_000_000.0 * SECONDS_PER_HOUR)
    return merged.where(F.col("device_time").isNotNull()).select("device_id", "device_time", behind.alias("hours_behind")).where(
        F.col("hours_behind") > F.lit(24.0)
    )


def firmware_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Devices whose software version differs between stored and merged profiles."""
    cells = state_cells(spark, tables_dir).where(F.col("table_name") == PROFILE_TABLE)
    stored = cells_to_rows(cells, {"softVersion": "old_version"}, INFO_FAMILY).select(F.col("row_key").alias("device_id"), "old_version")
    merged = merged_profiles(spark, tables_dir).select("device_id", F.col("soft_version").alias("new_version"))
    joined = stored.join(merged, "device_id")
    return joined.where(~F.col("old_version").eqNullSafe(F.col("new_version"))).select("device_id", "old_version", "new_version")


def router_fanout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Devices currently reporting through each router."""
    merged = merged_profiles(spark, tables_dir).where(F.col("router_id").isNotNull())
    return merged.groupBy("router_id").agg(
        F.count(F.lit(1)).alias("devices"),
        F.count_distinct("router_type").alias("router_types"),
        F.count_distinct("device_type").alias("device_types"),
    )


def profile_version_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Devices per software and hardware version, with distinct protocol versions."""
    merged = merged_profiles(spark, tables_dir)
    return merged.groupBy("soft_version", "hardware_version").agg(
        F.count(F.lit(1)).alias("devices"), F.count_distinct("protocol_version").alias("protocol_versions")
    )


def device_daily_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per device and UTC arrival day: accepted readings and position records, first and last arrival.

    Both topics are classified and their distinct accepted records counted per
    device id (``deviceID`` of a reading, field 13 of a record); a device that
    sends through one topic only has 0 for the other.
    """
    readings = accepted_readings(envelope_log(spark, tables_dir)).where(F.col("device_id").isNotNull())
    readings = distinct_records(readings.select(*RECORD_ID, "device_id", "timestamp")).select(
        "device_id", "timestamp", F.lit(1).alias("r"), F.lit(0).alias("p")
    )
    records = distinct_records(position_candidates(record_log(spark, tables_dir)).select(*RECORD_ID, "device_id", "timestamp"))
    records = records.select("device_id", "timestamp", F.lit(0).alias("r"), F.lit(1).alias("p"))
    both = readings.unionByName(records)
    return both.groupBy("device_id", utc_date(F.col("timestamp")).alias("arrival_day")).agg(
        F.sum("r").cast("bigint").alias("readings"),
        F.sum("p").cast("bigint").alias("position_records"),
        F.min("timestamp").alias("first_arrival"),
        F.max("timestamp").alias("last_arrival"),
    )


# ---------------------------------------------------------------- cells


def state_from_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per stored table and device, one text column per qualifier."""
    return cells_to_rows(state_cells(spark, tables_dir), PROFILE_QUALIFIERS, INFO_FAMILY)


# Columns of the profile table and the qualifiers they are stored under.
PROFILE_CELL_NAMES = {
    "device_time": "dTime",
    "service_time": "sTime",
    "longitude": "jingdu",
    "latitude": "weidu",
    "device_type": "dType",
    "router_id": "routeDevSysIdStr",
    "router_type": "roteType",
    "soft_version": "softVersion",
    "hardware_version": "hardwareVersion",
    "delivery_method": "deliveryMethod",
    "protocol_version": "version",
}


def profiles_to_cells(profiles: DataFrame) -> DataFrame:
    """Profile rows as ``info`` cells; times as UTC text, doubles as decimal text."""
    shaped = profiles.select(
        "device_id",
        utc_text(F.col("device_time")).alias("device_time"),
        utc_text(F.col("service_time")).alias("service_time"),
        *[F.col(c) for c in PROFILE_VALUES if c not in ("device_time", "service_time")],
    )
    return rows_to_cells(shaped, "device_id", PROFILE_CELL_NAMES, INFO_FAMILY)


def state_to_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The merged profile table written back as wide-column cells."""
    return profiles_to_cells(merged_profiles(spark, tables_dir))


# ---------------------------------------------------------------- record views


def record_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct record split into its fourteen named fields."""
    log = record_log(spark, tables_dir).select(*RECORD_ID, "value")
    parts = split_fields(F.col("value"))
    out = log.select(*RECORD_ID, field_count(F.col("value")).alias("field_count"), *[F.get(parts, i).alias(n) for i, n in enumerate(RECORD_FIELDS)])
    return distinct_records(out)


def record_shape_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per field count and data-code class, with empty device ids."""
    log = record_log(spark, tables_dir).select(*RECORD_ID, "value")
    parts = split_fields(F.col("value"))
    n = field_count(F.col("value"))
    rows = distinct_records(
        log.select(
            *RECORD_ID,
            n.alias("field_count"),
            is_device_msg(parts).alias("is_device_msg"),
            ((n >= 14) & (field(parts, "device_id") == "")).alias("__empty"),
        )
    )
    return rows.groupBy("field_count", "is_device_msg").agg(
        F.count(F.lit(1)).alias("records"), F.count(F.when(F.col("__empty"), 1)).alias("empty_device_id")
    )


def device_msg_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct records whose data code is ``deviceMsg`` ignoring case."""
    log = record_log(spark, tables_dir).select(*RECORD_ID, "value")
    parts = split_fields(F.col("value"))
    out = log.where(is_device_msg(parts)).select(*RECORD_ID, field(parts, "data_code").alias("data_code"))
    return distinct_records(out)
