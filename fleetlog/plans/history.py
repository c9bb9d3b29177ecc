"""History-topic jobs and reports.

``history_ingest`` is the ingest job: it reads the whole topic with the
declared envelope schema, sets rejected records aside with their reason,
upserts one row per reading identity into a history table partitioned by
``event_date`` and, after the data write, stores each partition's next offset
for the consumer group.  The reports below read the same plan.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlog.functions.keys import (
    date_text,
    day_hash,
    digest8,
    entity_digest,
    row_key,
    salt_label,
    signed_salt,
    unsigned_salt,
)
from fleetlog.functions.times import (
    day_label,
    epoch_seconds,
    epoch_text,
    hour_label,
    parse_local_time,
    seconds_between,
    utc_date,
    utc_hour_start,
)
from fleetlog.operators.cells import HISTORY_FAMILY, HISTORY_QUALIFIERS, rows_to_cells
from fleetlog.operators.envelopes import (
    HISTORY_VALUES,
    IDENTITY,
    accepted_readings,
    classify_envelopes,
    history_attributes,
    is_ts_type,
    parse_envelopes,
    resolve_event_time,
)
from fleetlog.operators.history import history_from_log, history_view, reduce_history
from fleetlog.operators.history import in_time_range
from fleetlog.operators.joins import bounded_broadcast
from fleetlog.operators.latest import latest_by_key, rank_by_time
from fleetlog.operators.logs import (
    ARRIVAL_COLUMNS,
    RECORD_ID,
    arrival_order,
    distinct_records,
    evenly_spread,
    records_id,
    with_arrival,
    with_computed,
)
from fleetlog.operators.offsets import offset_marks, resume
from fleetlog.session import checkpoint_root, new_work_dir
from fleetlog.sinks.files import is_complete
from fleetlog.sinks.ledger import LedgerStore
from fleetlog.sinks.rejects import reject_rows, write_rejects
from fleetlog.sinks.tables import publish_staged, read_stored, replace_partition, stage_once, upsert_partitions, write_partitioned
from fleetlog.sources.tables import envelope_log, offset_ledger

HISTORY_GROUP = "ts-history-writer"
PLUS8_ZONE = "+08:00"
HISTORY_JOB = "history"

STORED_HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("business_sys_id", T.StringType()),
        T.StructField("instruction_type", T.StringType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("data_code", T.StringType()),
        T.StructField("row_key", T.StringType()),
        T.StructField("data_json", T.StringType()),
        T.StructField("data_name", T.StringType()),
        T.StructField("device_type", T.StringType()),
        T.StructField("device_id", T.StringType()),
        T.StructField("arrival_ts", T.TimestampType()),
        T.StructField("arrival_partition", T.IntegerType()),
        T.StructField("arrival_offset", T.LongType()),
        T.StructField("arrival_topic", T.StringType()),
        T.StructField("event_date", T.DateType()),
    ]
)
HISTORY_CLUSTER = ["business_sys_id", "instruction_type", "event_time"]


# ---------------------------------------------------------------- the ingest job


class HistoryTables:
    """Locations of one history deployment: table, rejects, ledger, staging."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")
        self.history = f"{self.root}/history"
        self.rejects = f"{self.root}/rejects"
        self.ledger = f"{self.root}/ledger"
        self.staging = f"{self.root}/staging"
        self.outcomes = f"{self.root}/outcomes"

    def settle(self, spark: SparkSession) -> None:
        """Finish a merge that broke off; anything but a merge does this before it writes."""
        publish_staged(spark, self.history, STORED_HISTORY_SCHEMA, "event_date", self.staging)


def stored_rows(readings: DataFrame) -> DataFrame:
    """History-shaped ``readings`` with arrival columns as the table stores them."""
    return history_attributes(readings).select(*STORED_HISTORY_SCHEMA.fieldNames())


def merge_readings(spark: SparkSession, readings: DataFrame, tables: HistoryTables) -> None:
    """Merge history-shaped ``readings`` with arrival columns into the table, newest row per identity."""
    rows = stored_rows(readings)

    def combine(existing: DataFrame | None) -> DataFrame:
        return rows if existing is None else rows.unionByName(existing)

    touched = readings.select(utc_date(F.col("event_time")).alias("event_date"))
    upsert_partitions(
        spark, tables.history, STORED_HISTORY_SCHEMA, "event_date", touched, combine, tables.staging, HISTORY_CLUSTER,
        key=IDENTITY, newest=ARRIVAL_COLUMNS,
    )


@dataclass(frozen=True)
class BatchReport:
    """What one batch read and what it did to the history table."""

    records: int
    rejected: int
    inserted: int
    replaced: int
    event_dates: int


def report_batch(spark: SparkSession, outcomes: DataFrame, readings: DataFrame, tables: HistoryTables) -> BatchReport:
    """Count a batch's distinct records and identities against the table as it is before the merge."""
    records = distinct_records(outcomes.select(*RECORD_ID, "status"))
    read, rejected = records.agg(F.count(F.lit(1)), F.count_if(F.col("status") == "rejected")).first()
    rows = readings.select(*IDENTITY, F.lit(True).alias("read"), F.lit(False).alias("known"))
    if is_complete(spark, tables.history):
        stored = read_stored(spark, tables.history, STORED_HISTORY_SCHEMA)
        rows = rows.unionByName(stored.select(*IDENTITY, F.lit(False).alias("read"), F.lit(True).alias("known")))
    # One hash aggregation of identities alone, for the table grows and a join would sort it for each batch.
    found = rows.groupBy(*IDENTITY).agg(F.max("read").alias("read"), F.max("known").alias("known")).where("read")
    dates = F.count_distinct(utc_date(F.col("event_time")))
    counts = found.agg(F.count_if(~F.col("known")), F.count_if("known"), dates).first()
    return BatchReport(read, rejected, *counts)


def ingest_batch(
    spark: SparkSession,
    batch: DataFrame,
    tables: HistoryTables,
    batch_id: str,
    group: str = HISTORY_GROUP,
    after_data_write: Callable[[str], None] | None = None,
    monotonic_offsets: bool = False,
    append: bool = False,
    report: bool = False,
) -> BatchReport | None:
    """Apply one batch of the history topic: rejects, history upsert, then offsets.

    Every step can be repeated: what is stored about a batch is named for
    ``batch_id`` and the records in it, and the upsert keeps the newest arrival per
    identity, so re-running a batch after any failure ends in the same tables.
    Offsets are stored last, only after the data they cover is written;
    ``after_data_write`` (if given) is called between the two with the batch id.

    With ``append`` the batch's readings are added to the table without touching stored
    files, which suits small frequent batches.  Such a table can hold an identity more than
    once: read it with :func:`read_appended_history`, and tidy it with :func:`compact_history`.
    With ``report`` the batch is counted against the table before it is written.
    """
    tables.settle(spark)
    # Parse and classify once; rejects, readings and offset marks all read this
    # narrow projection (message text is kept for rejected records only),
    # written once per batch to the shared file system.
    outcomes = classify_envelopes(batch).select(
        *RECORD_ID,
        "timestamp",
        "status",
        "reason",
        F.when(F.col("status") == "rejected", F.col("value")).alias("value"),
        *IDENTITY,
        *[F.when(F.col("status") == "kept", F.col(c)).alias(c) for c in HISTORY_VALUES],
    )
    records = f"{batch_id}-{records_id(batch):x}"
    outcomes = stage_once(outcomes, f"{tables.outcomes}/batch={records}")
    write_rejects(reject_rows(outcomes, HISTORY_JOB), tables.rejects, HISTORY_JOB, records)
    readings = with_arrival(outcomes.where(F.col("status") == "kept")).select(*IDENTITY, *HISTORY_VALUES, *ARRIVAL_COLUMNS)
    counted = report_batch(spark, outcomes, readings, tables) if report else None
    if append:
        write_partitioned(
            stored_rows(readings), tables.history, "event_date", HISTORY_CLUSTER,
            append=True, key=IDENTITY, newest=ARRIVAL_COLUMNS,
        )
    else:
        merge_readings(spark, readings, tables)
    if after_data_write is not None:
        after_data_write(batch_id)
    marks = offset_marks(outcomes).select(
        F.lit(group).alias("group_id"), "topic", "partition", F.col("next_offset").alias("until_offset")
    )
    LedgerStore(spark, tables.ledger).commit(marks, monotonic=monotonic_offsets)
    return counted


BATCH_DAYS = 7


def ingest_in_batches(
    spark: SparkSession,
    log: DataFrame,
    tables: HistoryTables,
    group: str = HISTORY_GROUP,
    batch_days: int = BATCH_DAYS,
    after_data_write: Callable[[str], None] | None = None,
) -> None:
    """Ingest a log batch by batch (``batch_days`` UTC arrival days each), resuming from the ledger.

    Each batch reads only what the group's ledger says is unprocessed, so a
    restart after a failure re-reads exactly the batch whose offsets were not
    stored, and the idempotent upsert makes the replay change nothing.  Batches
    with nothing left to read are skipped.
    """
    seconds = 86400 * batch_days
    day_no = F.floor(F.unix_seconds(F.col("timestamp")) / F.lit(seconds)).cast("bigint")
    windows = [r.w for r in log.select(day_no.alias("w")).distinct().orderBy("w").collect()]
    store = LedgerStore(spark, tables.ledger)
    for w in windows:
        start, end = (F.timestamp_seconds(F.lit(edge * seconds)) for edge in (w, w + 1))
        arrived = log.where((F.col("timestamp") >= start) & (F.col("timestamp") < end))  # a range the scan can use
        pending = resume(arrived, store.read(), group)
        if pending.isEmpty():
            continue
        ingest_batch(spark, evenly_spread(pending), tables, f"window-{w}", group, after_data_write)


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """A stored history table, public columns."""
    return history_view(read_stored(spark, path, STORED_HISTORY_SCHEMA))


def read_appended_history(spark: SparkSession, path: str) -> DataFrame:
    """A history table that batches were appended to, public columns, newest row per identity."""
    stored = read_stored(spark, path, STORED_HISTORY_SCHEMA)
    return history_view(reduce_history(stored.select(*IDENTITY, *HISTORY_VALUES, *ARRIVAL_COLUMNS)))


def data_files(spark: SparkSession, path: str) -> DataFrame:
    """Data files and their bytes per event date of a stored history table."""
    stored = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").option("recursiveFileLookup", "true")
    date = F.regexp_extract("path", r"/event_date=(\d{4}-\d{2}-\d{2})/", 1)
    files = stored.load(path).select(F.to_date(F.when(date != "", date)).alias("event_date"), "length")
    return files.groupBy("event_date").agg(F.count(F.lit(1)).alias("files"), F.sum("length").alias("bytes"))


def partition_stats(spark: SparkSession, path: str) -> DataFrame:
    """Rows, data files and bytes per event date of a stored history table, to plan compaction.

    ``rows`` counts identities: versions that a later record replaced are not rows.
    """
    rows = read_stored(spark, path, STORED_HISTORY_SCHEMA).select("event_date", *IDENTITY).distinct()
    rows = rows.groupBy("event_date").agg(F.count(F.lit(1)).alias("rows"))
    return rows.join(data_files(spark, path), "event_date")


# Size of a compacted file.  It stays within one row group, which one task copies into the table.
COMPACT_FILE_BYTES = 64 << 20


def compact_history(spark: SparkSession, tables: HistoryTables, file_bytes: int = COMPACT_FILE_BYTES) -> None:
    """Keep the newest row alone of each identity, and merge the small files of each event date.

    Dates that hold no identity twice and no files to merge are left as they are.  Run it while
    no stream writes to the table.
    """
    tables.settle(spark)
    stored = read_stored(spark, tables.history, STORED_HISTORY_SCHEMA)
    now = data_files(spark, tables.history)
    wanted = now.select("event_date", F.col("files").alias("now"), F.least("files", F.ceil(F.col("bytes") / file_bytes)).alias("files"))
    checkpoint_root(spark)
    wanted = wanted.checkpoint()  # one row per date, as it is before files are replaced
    # Dates with files to merge are rewritten anyway; only the others are searched for replaced rows.
    merged, tidy = (wanted.where(cond).select("event_date") for cond in ("files < now", "files = now"))
    searched = stored.join(bounded_broadcast(tidy), "event_date", "left_semi")
    repeated = searched.groupBy("event_date", *IDENTITY).count().where("count > 1").select("event_date").distinct()
    upsert_partitions(
        spark, tables.history, STORED_HISTORY_SCHEMA, "event_date", merged.unionByName(repeated).checkpoint(),
        lambda rows: rows, tables.staging, HISTORY_CLUSTER, files=wanted.select("event_date", "files"),
        key=IDENTITY, newest=ARRIVAL_COLUMNS,
    )


def compaction_report(spark: SparkSession, tables: HistoryTables) -> DataFrame:
    """Compact a history table; return per event date its stored rows and files before and after."""

    def layout(rows: str, files: str) -> DataFrame:
        stored = read_stored(spark, tables.history, STORED_HISTORY_SCHEMA)
        counts = stored.groupBy("event_date").agg(F.count(F.lit(1)).alias(rows))
        found = data_files(spark, tables.history).select("event_date", F.col("files").alias(files))
        return counts.join(found, "event_date").checkpoint()  # one row per date

    checkpoint_root(spark)
    tables.settle(spark)
    before = layout("stored_before", "files_before")
    compact_history(spark, tables)
    after = layout("rows", "files_after")
    return after.join(before, "event_date").select("event_date", "rows", "stored_before", "files_before", "files_after")


def run_history_ingest(spark: SparkSession, log: DataFrame, ledger: DataFrame, root: str) -> HistoryTables:
    """Ingest a whole log into the tables under ``root`` and commit its offsets."""
    tables = HistoryTables(root)
    LedgerStore(spark, tables.ledger).replace(ledger)
    ingest_batch(spark, log, tables, "full")
    return tables


def history_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the ingest job over the whole history topic; return the history table."""
    tables = run_history_ingest(
        spark, envelope_log(spark, tables_dir), offset_ledger(spark, tables_dir), new_work_dir(spark, "history")
    )
    return read_history(spark, tables.history)


def history_backfill(spark: SparkSession, log: DataFrame, tables: HistoryTables, event_date: str) -> None:
    """Rebuild one event date of a history table from the whole log.

    Readings of that date can arrive days later, so the whole log is read; the
    date predicate sits below the identity aggregation, so only that date's
    readings are shuffled.  Only that date's partition is replaced; without
    readings it ends up empty.
    """
    tables.settle(spark)
    readings = accepted_readings(log).where(utc_date(F.col("event_time")) == F.lit(event_date).cast("date"))
    rows = reduce_history(readings.select(*IDENTITY, *HISTORY_VALUES, *ARRIVAL_COLUMNS))
    replace_partition(
        rows.select(*STORED_HISTORY_SCHEMA.fieldNames()), tables.history, "event_date", event_date, HISTORY_CLUSTER
    )


BACKFILL_DATE = "2026-03-15"


def history_backfill_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the 2026-03-15 partition of a history table; return that partition."""
    tables = HistoryTables(new_work_dir(spark, "backfill"))
    history_backfill(spark, envelope_log(spark, tables_dir), tables, BACKFILL_DATE)
    return read_history(spark, tables.history).where(F.col("event_date") == F.lit(BACKFILL_DATE).cast("date"))


# ---------------------------------------------------------------- parsing views


def envelope_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct envelope parsed once into text columns, with a parse flag."""
    parsed = parse_envelopes(envelope_log(spark, tables_dir).select(*RECORD_ID, "value"))
    cols = [
        "parsed",
        "msg_type",
        "business_sys_id",
        "instruction_type",
        "data_code",
        "data_name",
        "device_type",
        "device_id",
        "device_time",
        "service_time",
        "data_json",
    ]
    return distinct_records(parsed.select(*RECORD_ID, *cols))


def _ts_envelopes(log: DataFrame) -> DataFrame:
    return parse_envelopes(log).where(F.col("parsed") & is_ts_type(F.col("msg_type")))


def ts_envelopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct envelopes whose type is ``ts`` ignoring case (not trimmed)."""
    ts = _ts_envelopes(envelope_log(spark, tables_dir).select(*RECORD_ID, "value"))
    return distinct_records(ts.select(*RECORD_ID, "msg_type"))


def event_time_resolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event time of each ts envelope: device time, else service time."""
    ts = resolve_event_time(_ts_envelopes(envelope_log(spark, tables_dir).select(*RECORD_ID, "value")))
    return distinct_records(ts.select(*RECORD_ID, "event_text", "fallback", "event_time"))


def epoch_seconds_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Epoch seconds of each parsable ts event time, in UTC and at +08:00."""
    ts = resolve_event_time(_ts_envelopes(envelope_log(spark, tables_dir).select(*RECORD_ID, "value")))
    secs = epoch_seconds(F.col("event_time"))
    plus8 = epoch_seconds(parse_local_time(F.col("event_text"), PLUS8_ZONE))
    out = ts.where(F.col("event_time").isNotNull()).select(
        *RECORD_ID,
        secs.alias("epoch_utc"),
        plus8.alias("epoch_plus8"),
        epoch_text(secs).alias("epoch_text"),
    )
    return distinct_records(out)


def day_hour_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrival day (``yyyyMMdd``) and hour (``yyyy-MM-dd-HH``) labels in UTC."""
    log = envelope_log(spark, tables_dir)
    out = log.select(*RECORD_ID, day_label(F.col("timestamp")).alias("day_label"), hour_label(F.col("timestamp")).alias("hour_label"))
    return distinct_records(out)


def message_type_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages per arrival day and lower-cased (untrimmed) message type."""
    parsed = parse_envelopes(envelope_log(spark, tables_dir).select(*RECORD_ID, "timestamp", "value"))
    rows = distinct_records(
        parsed.select(*RECORD_ID, utc_date(F.col("timestamp")).alias("arrival_day"), F.lower(F.col("msg_type")).alias("msg_type"))
    )
    return rows.groupBy("arrival_day", "msg_type").agg(F.count(F.lit(1)).alias("messages"))


# Leaves of the message body that the ingest reads by name.
EXPECTED_MSG_FIELDS = ["instructionType", "dataCode", "dataName", "deviceType", "deviceID", "deviceTime", "serviceTime"]
MSG_TEXT_SCHEMA = T.StructType(
    [T.StructField("content", T.StructType([T.StructField("msg", T.StringType())]))]
)


def envelope_field_census(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many envelopes carry each key of the message body, and how many leave it empty.

    A body is read as a map in one parse.  A body that repeats a key cannot be
    a map, so its distinct keys are read one path at a time instead.
    """
    parsed = parse_envelopes(envelope_log(spark, tables_dir).select(*RECORD_ID, "value")).where(F.col("parsed"))
    msg_text = F.from_json(F.col("data_json"), MSG_TEXT_SCHEMA).getField("content").getField("msg")
    body = distinct_records(parsed.select(*RECORD_ID, msg_text.alias("msg")))
    body = with_computed(body, __keys=F.json_object_keys(F.col("msg"))).where(F.col("__keys").isNotNull())
    distinct_keys = F.size(F.col("__keys")) == F.size(F.array_distinct(F.col("__keys")))
    as_map = F.map_entries(F.from_json(F.col("msg"), T.MapType(T.StringType(), T.StringType())))
    by_path = F.expr(
        "transform(array_distinct(__keys), k -> named_struct("
        "'key', k, 'value', get_json_object(msg, concat('$[\\'', k, '\\']'))))"
    )
    entries = body.select(F.explode(F.when(distinct_keys, as_map).otherwise(by_path)).alias("e"))
    entries = entries.select(F.col("e.key").alias("field"), F.col("e.value").alias("v"))
    empty = F.col("v").isNull() | (F.col("v") == "") | (F.col("v") == "null")
    out = entries.groupBy("field").agg(
        F.count(F.lit(1)).alias("envelopes"),
        F.count(F.when(empty, F.lit(1))).alias("empty_or_null"),
    )
    return out.withColumn("expected", F.col("field").isin(EXPECTED_MSG_FIELDS))


# ---------------------------------------------------------------- keys


def _accepted(spark: SparkSession, tables_dir: str) -> DataFrame:
    return accepted_readings(envelope_log(spark, tables_dir))


def day_salts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Signed day salt and key label of every event date in the history table."""
    dates = _accepted(spark, tables_dir).select(utc_date(F.col("event_time")).alias("event_date")).distinct()
    h = day_hash(F.col("event_date"))
    return dates.select(
        "event_date",
        date_text(F.col("event_date")).alias("date_text"),
        h.alias("hash"),
        signed_salt(h).alias("salt"),
        unsigned_salt(h).alias("unsigned_salt"),
        salt_label(signed_salt(h)).alias("label"),
    )


def key_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entity and code digests for every entity and data code in the history table."""
    acc = _accepted(spark, tables_dir)
    entities = acc.select(F.concat("business_sys_id", "instruction_type").alias("input_text")).distinct()
    codes = acc.select(F.col("data_code").alias("input_text")).distinct()
    return entities.select(F.lit("entity").alias("kind"), "input_text").unionByName(
        codes.select(F.lit("code").alias("kind"), "input_text")
    ).withColumn("digest", digest8(F.col("input_text")))


def history_row_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row key of every accepted ts envelope."""
    acc = _accepted(spark, tables_dir)
    keys = acc.select(
        *RECORD_ID,
        row_key(F.col("business_sys_id"), F.col("instruction_type"), F.col("event_time"), F.col("data_code")).alias("row_key"),
    )
    return distinct_records(keys)


def digest_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entity digests shared by two or more (business id, instruction) pairs."""
    pairs = _accepted(spark, tables_dir).select("business_sys_id", "instruction_type").distinct()
    tagged = pairs.select(
        entity_digest(F.col("business_sys_id"), F.col("instruction_type")).alias("digest"),
        F.concat(F.col("business_sys_id"), F.lit("/"), F.col("instruction_type")).alias("pair"),
    )
    grouped = tagged.groupBy("digest").agg(F.count(F.lit(1)).cast("int").alias("pair_count"), F.array_sort(F.collect_list("pair")).alias("pairs"))
    return grouped.where(F.col("pair_count") >= 2)


def identity_overwrites(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Identities carried by two or more different message texts, with the kept record.

    Texts are compared by their 128-bit MD5 digest, so message text never
    crosses the network; identities are small groups.
    """
    acc = _accepted(spark, tables_dir).select(*IDENTITY, "device_id", "topic", "partition", "offset", *ARRIVAL_COLUMNS, F.md5("value").alias("__text"))
    out = acc.groupBy(*IDENTITY).agg(
        F.count_distinct("__text").alias("versions"),
        F.count_distinct("device_id").alias("devices"),
        F.max_by(F.struct("topic", "partition", "offset"), F.struct(*arrival_order())).alias("__kept"),
    )
    return out.where(F.col("versions") >= 2).select(*IDENTITY, "versions", "devices", "__kept.topic", "__kept.partition", "__kept.offset")


# ---------------------------------------------------------------- reports on readings


def _distinct_accepted(spark: SparkSession, tables_dir: str, *cols) -> DataFrame:
    return distinct_records(_accepted(spark, tables_dir).select(*RECORD_ID, *cols))


def late_readings_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per event date: accepted readings, late by over an hour or a day, early, fallback."""
    rows = _distinct_accepted(
        spark, tables_dir, utc_date(F.col("event_time")).alias("event_date"),
        seconds_between(F.col("timestamp"), F.col("event_time")).alias("delay"), "fallback",
    )
    return rows.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count(F.when(F.col("delay") > 3600, 1)).alias("late_1h"),
        F.count(F.when(F.col("delay") > 86400, 1)).alias("late_1d"),
        F.count(F.when(F.col("delay") < 0, 1)).alias("early"),
        F.count(F.when(F.col("fallback"), 1)).alias("fallback"),
    )


# Candidate lateness limits, in seconds, for choosing a watermark per data code.
LATENESS_LIMITS = {"over_1h": 3600, "over_6h": 6 * 3600, "over_1d": 86400, "over_7d": 7 * 86400}


def late_readings_by_code(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per data code: accepted readings, and how many arrived later than each candidate limit.

    A watermark of that limit would have dropped them; resends at new offsets
    count separately, a record stored twice once.
    """
    rows = _distinct_accepted(spark, tables_dir, "data_code", seconds_between(F.col("timestamp"), F.col("event_time")).alias("delay"))
    return rows.groupBy("data_code").agg(
        F.count(F.lit(1)).alias("readings"),
        *[F.count(F.when(F.col("delay") > limit, 1)).alias(name) for name, limit in LATENESS_LIMITS.items()],
        F.max("delay").alias("max_delay"),
    )


QUANTILE_ACCURACY = 10_000


def lateness_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate p50/p90/p99 of arrival delay per data code (mergeable sketches)."""
    rows = _distinct_accepted(spark, tables_dir, "data_code", seconds_between(F.col("timestamp"), F.col("event_time")).alias("delay"))
    q = F.percentile_approx("delay", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    out = rows.groupBy("data_code").agg(F.count(F.lit(1)).alias("readings"), q.alias("__q"))
    return out.select("data_code", "readings", F.col("__q")[0].alias("p50"), F.col("__q")[1].alias("p90"), F.col("__q")[2].alias("p99"))


def _history(spark: SparkSession, tables_dir: str, values=HISTORY_VALUES) -> DataFrame:
    return history_from_log(envelope_log(spark, tables_dir), values)


def daily_counts(history: DataFrame) -> DataFrame:
    """Per event date and data code of a history table: rows, entities and devices."""
    return history.groupBy("event_date", "data_code").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_distinct("business_sys_id", "instruction_type").alias("entities"),
        F.count_distinct("device_id").alias("devices"),
    )


def daily_reading_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per event date and data code: history rows, entities and devices."""
    return daily_counts(_history(spark, tables_dir, ["device_id"]))


TOP_ENTITIES = 10


def top_entities(history: DataFrame, k: int = TOP_ENTITIES) -> DataFrame:
    """The ``k`` business systems with most rows of a history table per event date."""
    counts = history.groupBy("event_date", "business_sys_id").agg(F.count(F.lit(1)).alias("readings"))
    ranked = rank_by_time(counts, ["event_date"], [F.col("readings").desc(), F.col("business_sys_id").asc()], k)
    return ranked.select("event_date", F.col("rank").cast("int").alias("rank"), "business_sys_id", "readings")


def top_entities_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten business systems with most history rows per event date."""
    return top_entities(_history(spark, tables_dir, []))


def history_to_cells(history: DataFrame) -> DataFrame:
    """A stored history table (with arrival columns) as ``data`` cells keyed by row key.

    Rows whose keys collide (digest collisions) share one key; the newest
    arrival supplies every cell of it, as in a key-ordered store.
    """
    per_key = latest_by_key(history, ["row_key"], arrival_order(), HISTORY_VALUES)
    return rows_to_cells(per_key, "row_key", HISTORY_QUALIFIERS, HISTORY_FAMILY)


def history_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The history table as wide-column cells keyed by row key (family ``data``)."""
    return history_to_cells(_history(spark, tables_dir))


VALUE_SCHEMA = T.StructType(
    [
        T.StructField(
            "content",
            T.StructType(
                [T.StructField("msg", T.StructType([T.StructField("value", T.StringType()), T.StructField("unit", T.StringType())]))]
            ),
        )
    ]
)


def value_stats(history: DataFrame) -> DataFrame:
    """Per UTC event hour, data code and unit of a history table: readings and value range and mean.

    A value that is not a number counts as a reading but not in the statistics.
    """
    h = history.select("event_time", "data_code", "data_json")
    msg = F.from_json(F.col("data_json"), VALUE_SCHEMA).getField("content").getField("msg")
    rows = h.select(
        utc_hour_start(F.col("event_time")).alias("hour_start"),
        "data_code",
        msg.getField("unit").alias("unit"),
        msg.getField("value").try_cast("double").alias("v"),
    )
    return rows.groupBy("hour_start", "data_code", "unit").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count("v").alias("numeric"),
        F.min("v").alias("min_value"),
        F.max("v").alias("max_value"),
        F.avg("v").alias("mean_value"),
    )


def hourly_value_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC event hour, data code and unit: readings and the range and mean of their values.

    Reads the deduplicated history, so resends and copies count once.
    """
    return value_stats(_history(spark, tables_dir, ["data_json"]))


DEVICE_RANGE = ("3999999000017", "2026-03-10 00:00:00", "2026-03-11 00:00:00")


def device_range(history: DataFrame, device_id: str, start: str, end: str) -> DataFrame:
    """Stored readings of one device in ``[start, end)`` (UTC).

    The device is not part of the history key, so this filters after the
    identity winner is chosen: a reading overwritten by another device's
    record is not returned.  On a stored table the date predicate prunes
    partitions.
    """
    return history_view(in_time_range(history, start, end).where(F.col("device_id") == device_id))


def device_history_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History rows of device 3999999000017 on 2026-03-10 (UTC)."""
    device_id, start, end = DEVICE_RANGE
    return device_range(_history(spark, tables_dir), device_id, start, end)

