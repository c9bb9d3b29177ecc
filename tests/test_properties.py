"""Batch cuts, replays, restarts and round trips leave the results unchanged."""

import os
import tempfile

from pyspark.sql import functions as F

from fleetlog.operators.envelopes import classify_envelopes
from fleetlog.operators.logs import distinct_records
from fleetlog.operators.records import classify_positions, classify_profiles
from fleetlog.operators.state import stored_profiles
from fleetlog.plans import devices, history
from fleetlog.plans.devices import POSITIONS, fold_by_day, read_state, run_state_merge
from fleetlog.plans.history import HistoryTables, ingest_batch, ingest_in_batches, read_appended_history, read_history
from fleetlog.sinks.ledger import LedgerStore
from fleetlog.sources.streams import read_log_stream
from fleetlog.sources.tables import envelope_log, offset_ledger, record_log, state_cells
from fleetlog.streaming.jobs import start_history_stream
from tests.compare import normalise
from tests.logs import envelope, log, record


def rows_of(df):
    return normalise(df.collect(), df.columns)


def test_rank_one_equals_latest(spark, small):
    top = devices.recent_positions_top3(spark, small).where(F.col("rank") == 1)
    top = top.select("device_id", "device_time", "service_time", "longitude", "latitude")
    assert rows_of(top) == rows_of(devices.latest_positions(spark, small))


def test_cells_round_trip(spark, small):
    profiles = devices.merged_profiles(spark, small).select(*devices.PROFILE_COLUMNS)
    cells = devices.profiles_to_cells(profiles).select(
        F.lit("device_profile").alias("table_name"), "row_key", "family", "qualifier",
        F.current_timestamp().alias("cell_time"), "value",
    )
    back = stored_profiles(cells).select(*devices.PROFILE_COLUMNS)
    assert rows_of(back) == rows_of(profiles)


def test_kept_dropped_rejected_add_up(spark, small):
    env = distinct_records(envelope_log(spark, small))
    rec = distinct_records(record_log(spark, small))
    for classified, n in ((classify_envelopes(env), env.count()), (classify_positions(rec), rec.count()), (classify_profiles(rec), rec.count())):
        counts = {r.status: r["count"] for r in classified.groupBy("status").count().collect()}
        assert sum(counts.values()) == n
        assert set(counts) <= {"kept", "dropped", "rejected"}


def test_replayed_and_split_batches_give_the_same_history(spark, small):
    whole = history.history_ingest(spark, small)
    log_df = envelope_log(spark, small)
    root = tempfile.mkdtemp(prefix="hist-")
    tables = HistoryTables(root)
    halves = log_df.randomSplit([0.5, 0.5], seed=7)
    ingest_batch(spark, halves[1], tables, "b1")
    ingest_batch(spark, halves[0], tables, "b0")
    ingest_batch(spark, halves[1], tables, "b1-replay")
    assert rows_of(read_history(spark, tables.history)) == rows_of(whole)


def test_recovery_after_failure_between_data_and_offsets(spark):
    rows = [(f"t", p, o, o * 60 * 24 + p, "k", envelope(device_time=f"2026-03-{1 + o % 20:02d} 10:0{p}:00", device=f"d{o}")) for p in (0, 1) for o in range(0, 20)]
    log_df = log(spark, rows)
    clean = HistoryTables(tempfile.mkdtemp(prefix="clean-"))
    ingest_in_batches(spark, log_df, clean, batch_days=5)
    crashed = HistoryTables(tempfile.mkdtemp(prefix="crash-"))

    class Stop(Exception):
        pass

    def fail(batch_id):
        raise Stop(batch_id)

    try:
        ingest_in_batches(spark, log_df, crashed, batch_days=5, after_data_write=fail)
    except Stop:
        pass
    assert LedgerStore(spark, crashed.ledger).read().count() == 0
    ingest_in_batches(spark, log_df, crashed, batch_days=5)
    assert rows_of(read_history(spark, crashed.history)) == rows_of(read_history(spark, clean.history))
    assert rows_of(LedgerStore(spark, crashed.ledger).read()) == rows_of(LedgerStore(spark, clean.ledger).read())


def test_fold_by_day_equals_one_merge(spark):
    rows = []
    for day in range(3):
        for i in range(6):
            dev = f"d{i % 3}"
            # equal device times across days force the arrival tie-break
            rows.append(("c", i % 2, day * 10 + i, day * 1440 + i, "k", record(device=dev, device_time=f"2026-03-0{1 + (i % 2)} 10:00:00", lon=f"{day}.{i}")))
    log_df = log(spark, rows)
    cells = state_cells(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")).limit(0)
    once = run_state_merge(spark, POSITIONS, log_df, cells, offset_ledger(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")).limit(0), tempfile.mkdtemp(prefix="once-"))
    folded = fold_by_day(spark, POSITIONS, log_df, cells, tempfile.mkdtemp(prefix="fold-"))
    assert rows_of(read_state(spark, POSITIONS, folded)) == rows_of(read_state(spark, POSITIONS, once))


def test_history_stream_with_restart_equals_batch(spark, small):
    log_df = envelope_log(spark, small)
    root = tempfile.mkdtemp(prefix="stream-")
    for i, part in enumerate(log_df.randomSplit([1.0, 1.0, 1.0], seed=3)):
        part.coalesce(1).write.parquet(f"{root}/in/s={i}")
    stream = read_log_stream(spark, f"{root}/in/*", max_files_per_trigger=1)
    tables = HistoryTables(f"{root}/tables")
    state = {"failed": False}

    def fail_once(batch_id):
        if batch_id == "epoch-1" and not state["failed"]:
            state["failed"] = True
            raise RuntimeError("stop after data write")

    q = start_history_stream(spark, stream, tables, f"{root}/ckpt", "1 second", fail_once)
    try:
        q.processAllAvailable()
    except Exception:
        pass
    q.stop()
    q = start_history_stream(spark, stream, tables, f"{root}/ckpt", "1 second")
    q.processAllAvailable()
    q.stop()
    assert state["failed"]
    assert rows_of(read_appended_history(spark, tables.history)) == rows_of(history.history_ingest(spark, small))
    # the ledger names the end of every partition of the topic
    led = {(r.partition, r.until_offset) for r in LedgerStore(spark, tables.ledger).read().collect()}
    ends = {(r.partition, r.m + 1) for r in log_df.groupBy("partition").agg(F.max("offset").alias("m")).collect()}
    assert led == ends


def test_reports_over_the_stored_table_equal_reports_over_the_log(spark, small):
    from fleetlog.plans.history import STORED_HISTORY_SCHEMA, daily_counts, history_to_cells, top_entities, value_stats
    from fleetlog.sinks.tables import read_stored

    tables = HistoryTables(tempfile.mkdtemp(prefix="stored-"))
    ingest_batch(spark, envelope_log(spark, small), tables, "full")
    stored = read_stored(spark, tables.history, STORED_HISTORY_SCHEMA)
    assert rows_of(daily_counts(stored)) == rows_of(history.daily_reading_counts(spark, small))
    assert rows_of(top_entities(stored)) == rows_of(history.top_entities_daily(spark, small))
    assert rows_of(history_to_cells(stored)) == rows_of(history.history_cells(spark, small))
    assert rows_of(value_stats(stored)) == rows_of(history.hourly_value_stats(spark, small))
