"""Jobs that keep a stored history table going: daily runs, and records taken out of quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlog.functions.times import parse_utc_time, utc_date
from fleetlog.operators.envelopes import HISTORY_VALUES, IDENTITY, parse_envelopes
from fleetlog.operators.history import reduce_history
from fleetlog.operators.logs import ARRIVAL_COLUMNS, RECORD_ID, arrival_order, evenly_spread, records_id, with_arrival
from fleetlog.plans.devices import arrival_days, arrived_on
from fleetlog.plans.history import (
    HISTORY_JOB,
    STORED_HISTORY_SCHEMA,
    HistoryTables,
    compact_history,
    ingest_batch,
    merge_readings,
    run_history_ingest,
)
from fleetlog.session import new_work_dir
from fleetlog.sinks.files import is_complete
from fleetlog.sinks.rejects import read_rejects, release
from fleetlog.sinks.tables import read_stored, stage_once
from fleetlog.sources.tables import envelope_log, offset_ledger

RUN_SCHEMA = T.StructType(
    [T.StructField("run_date", T.DateType())]
    + [
        T.StructField(name, T.LongType())
        for name in ("records", "rejected", "inserted", "replaced", "event_dates", "table_rows")
    ]
)


def ingest_by_day(spark: SparkSession, log: DataFrame, tables: HistoryTables) -> DataFrame:
    """Ingest a log one UTC arrival day at a time, and report what each run did to the table.

    ``inserted`` and ``replaced`` count reading identities that the table lacked and had.  A day
    that runs again replaces its own rows by equal ones and inserts none.

    A day's readings fall on several event dates, so each run appends its rows instead of
    rewriting those dates, and the replaced versions are dropped once, after the last day.  If the
    days break off, ``read_appended_history`` reads the table, and the next call tidies it.
    """
    runs, rows = [], 0
    if is_complete(spark, tables.history):
        tables.settle(spark)
        rows = read_stored(spark, tables.history, STORED_HISTORY_SCHEMA).select(*IDENTITY).distinct().count()
    for day in arrival_days(log):
        batch = evenly_spread(log.where(arrived_on(day)))
        done = ingest_batch(spark, batch, tables, day.isoformat(), append=True, report=True)
        rows += done.inserted
        runs.append((day, done.records, done.rejected, done.inserted, done.replaced, done.event_dates, rows))
    if runs:
        compact_history(spark, tables)
    return spark.createDataFrame(runs, RUN_SCHEMA)  # one row per day


def history_daily_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each day's ingest run read, rejected, added and replaced on one growing history table."""
    return ingest_by_day(spark, envelope_log(spark, tables_dir), HistoryTables(new_work_dir(spark, "daily-runs")))


def replay_bad_times(spark: SparkSession, tables: HistoryTables) -> DataFrame:
    """Take quarantined records with an unreadable device time into history under their service time.

    Returns the readings that the table gained, as stored, with ``replaced``: whether an older record of
    the same identity had to go.  Records without a valid service time stay in quarantine.  The gains are
    written down before the merge, so a replay that broke off ends, and reports, as if it had not.
    """
    tables.settle(spark)
    waiting = read_rejects(spark, tables.rejects, HISTORY_JOB).where(F.col("reason") == "bad_time")
    name = f"{tables.outcomes}/replay={records_id(waiting):x}"
    repaired = parse_envelopes(waiting.drop("reason")).withColumn("event_time", parse_utc_time(F.col("service_time")))
    repaired = with_arrival(repaired.where("event_time IS NOT NULL"))
    repaired = stage_once(repaired.select(*RECORD_ID, *IDENTITY, *HISTORY_VALUES, *ARRIVAL_COLUMNS), f"{name}/records")
    newest = reduce_history(repaired.select(*IDENTITY, *HISTORY_VALUES, *ARRIVAL_COLUMNS))
    stored = read_stored(spark, tables.history, STORED_HISTORY_SCHEMA)
    stored = stored.select("event_date", *IDENTITY, F.struct(*arrival_order()).alias("stored"))
    gains = newest.join(stored, ["event_date", *IDENTITY], "left")
    gains = gains.where(F.col("stored").isNull() | (F.struct(*arrival_order()) > F.col("stored")))
    gains = stage_once(gains.withColumn("replaced", F.col("stored").isNotNull()).drop("stored"), f"{name}/gains")
    merge_readings(spark, gains.select(*IDENTITY, *HISTORY_VALUES, *ARRIVAL_COLUMNS), tables)
    release(repaired, tables.rejects, HISTORY_JOB)
    return gains


def bad_time_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The readings that history gains when records with an unreadable device time use their service time."""
    tables = run_history_ingest(
        spark, envelope_log(spark, tables_dir), offset_ledger(spark, tables_dir), new_work_dir(spark, "replay")
    )
    gained = replay_bad_times(spark, tables)
    return gained.select(*IDENTITY, "row_key", "data_name", "device_type", "device_id", "replaced")
