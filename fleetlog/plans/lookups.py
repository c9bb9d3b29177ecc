"""History lookups: by entity and time range, and by row-key range.

``history_lookup`` answers each request from the history table with
``start <= event_time < end``.  ``row_key_range_scan`` serves requests the way
a key-ordered store does, from start and stop row keys: it also returns rows
of other entities whose digests collide, and, since the keys carry the start
date's label, a range across midnight sees only rows under that label.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlog.functions.keys import key_prefix
from fleetlog.functions.times import epoch_seconds, epoch_text, parse_utc_time, utc_date
from fleetlog.operators.history import history_from_log
from fleetlog.operators.joins import bounded_broadcast
from fleetlog.operators.lookups import in_requested_hours, range_join
from fleetlog.operators.offsets import consumed
from fleetlog.plans.history import HISTORY_GROUP, read_history, run_history_ingest
from fleetlog.session import new_work_dir
from fleetlog.sources.tables import envelope_log, offset_ledger, range_requests

ENTITY = ["business_sys_id", "instruction_type"]


def parsed_requests(requests: DataFrame) -> DataFrame:
    """Requests with ``start``/``end`` timestamps read like event times (UTC)."""
    return requests.select(
        "*",
        parse_utc_time(F.col("start_time")).alias("start"),
        parse_utc_time(F.col("end_time")).alias("end"),
    )


def on_requested_dates(history: DataFrame, requests: DataFrame) -> DataFrame:
    """The history rows on event dates that some request's ``[start, end)`` touches.

    On a stored table the date join becomes a partition filter of the scan, so other
    dates are not read.
    """
    last = utc_date(F.col("end") - F.expr("INTERVAL 1 MICROSECOND"))
    asked = requests.where(F.col("start") < F.col("end"))
    dates = asked.select(F.explode(F.sequence(utc_date(F.col("start")), last)).alias("event_date")).distinct()
    return history.join(bounded_broadcast(dates), "event_date", "left_semi")


def lookup(history: DataFrame, requests: DataFrame) -> DataFrame:
    """One row per request and history row of its entity inside ``[start, end)``.

    Of a stored history table only the event dates that requests cover are read.
    """
    req = parsed_requests(requests).where(F.col("start").isNotNull() & F.col("end").isNotNull())
    req = req.select("request_id", *ENTITY, "start", "end")
    rows = on_requested_dates(history, req).select(*ENTITY, "event_time", "data_code", "row_key", "data_name", "device_id")
    joined = range_join(
        req,
        rows,
        ENTITY,
        epoch_seconds(F.col("event_time")),
        epoch_seconds(F.col("start")),
        epoch_seconds(F.col("end")),
        (F.col("event_time") >= F.col("start")) & (F.col("event_time") < F.col("end")),
    )
    return joined.select("request_id", "event_time", "data_code", "row_key", "data_name", "device_id")


def history_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answer every stored lookup request from the history of the whole topic."""
    requests = range_requests(spark, tables_dir)

    def wanted(readings: DataFrame) -> DataFrame:
        start, end = epoch_seconds(F.col("start")), epoch_seconds(F.col("end"))
        return in_requested_hours(readings, parsed_requests(requests), ENTITY, epoch_seconds(F.col("event_time")), start, end)

    return lookup(history_from_log(envelope_log(spark, tables_dir), ["data_name", "device_id"], wanted), requests)


def stored_history_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answer every lookup request from the history table as far as the ledger says it is stored."""
    ledger = offset_ledger(spark, tables_dir)
    log = consumed(envelope_log(spark, tables_dir), ledger, HISTORY_GROUP)
    tables = run_history_ingest(spark, log, ledger, new_work_dir(spark, "stored-history"))
    found = lookup(read_history(spark, tables.history), range_requests(spark, tables_dir))
    return found.select("request_id", "event_time", "data_code", "row_key", "data_name")


def key_bounds(requests: DataFrame, with_parts: bool = False) -> DataFrame:
    """Start and stop row keys of each request (NULL when a bound does not parse).

    ``with_parts`` also returns the shared prefix and both bounds' epoch seconds.
    """
    req = parsed_requests(requests)
    ok = F.col("start").isNotNull() & F.col("end").isNotNull()
    parts = req.select(
        "request_id",
        F.when(ok, key_prefix(F.col("business_sys_id"), F.col("instruction_type"), utc_date(F.col("start")))).alias("__prefix"),
        F.when(ok, epoch_seconds(F.col("start"))).alias("__from"),
        F.when(ok, epoch_seconds(F.col("end"))).alias("__to"),
    )
    keys = parts.select(
        "*",
        F.concat(F.col("__prefix"), epoch_text(F.col("__from"))).alias("start_key"),
        F.concat(F.col("__prefix"), epoch_text(F.col("__to"))).alias("stop_key"),
    )
    if with_parts:
        return keys
    return keys.select("request_id", "start_key", "stop_key")


def lookup_key_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Start and stop row keys of every lookup request."""
    return key_bounds(range_requests(spark, tables_dir))


def _row_prefix(event_date: Column) -> Column:
    return key_prefix(F.col("business_sys_id"), F.col("instruction_type"), event_date)


def key_range_scan(history: DataFrame, requests: DataFrame) -> DataFrame:
    """History rows with ``start_key <= row_key < stop_key`` (byte order) per request.

    Both bounds share their prefix (label and entity digest), so every key
    between them has it too, and its 10-digit seconds lie in
    ``[start seconds, stop seconds)``: those two facts drive the bucketed join,
    and the exact key comparison decides.
    """
    b = key_bounds(requests, with_parts=True).where(F.col("start_key").isNotNull())
    # A row key starts with key_prefix(entity, event date) and carries the
    # epoch seconds of event_time next, so both come from the columns.
    rows = on_requested_dates(history, parsed_requests(requests)).select(
        "row_key", "business_sys_id", "instruction_type", "event_time", "data_code", "data_name",
        _row_prefix(F.col("event_date")).alias("__prefix"),
        epoch_seconds(F.col("event_time")).alias("__secs"),
    )
    joined = range_join(
        b,
        rows,
        ["__prefix"],
        F.col("__secs"),
        F.col("__from"),
        F.col("__to"),
        (F.col("row_key") >= F.col("start_key")) & (F.col("row_key") < F.col("stop_key")),
    )
    return joined.select("request_id", "row_key", "business_sys_id", "instruction_type", "event_time", "data_code", "data_name")


def row_key_range_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Serve every lookup request by row-key range over the history of the whole topic."""
    requests = range_requests(spark, tables_dir)

    def wanted(readings: DataFrame) -> DataFrame:
        bounds = key_bounds(requests, with_parts=True)
        rows = readings.withColumn("__prefix", _row_prefix(utc_date(F.col("event_time"))))
        seconds = epoch_seconds(F.col("event_time"))
        return in_requested_hours(rows, bounds, ["__prefix"], seconds, F.col("__from"), F.col("__to")).drop("__prefix")

    return key_range_scan(history_from_log(envelope_log(spark, tables_dir), ["data_name"], wanted), requests)
