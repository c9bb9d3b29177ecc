"""Jobs that run again on tables they already keep (all messages are made up)."""

from contextlib import contextmanager

import pytest
from pyspark.sql import functions as F

from fleetlog.functions.envelope import is_json_object, parse_outer
from fleetlog.functions.fields import to_double
from fleetlog.functions.times import utc_date, utc_literal
from fleetlog.operators.history import in_time_range
from fleetlog.plans.devices import POSITIONS, StateTables, read_state, run_state_merge
from fleetlog.plans.history import (
    HistoryTables,
    compact_history,
    history_backfill,
    ingest_batch,
    ingest_in_batches,
    partition_stats,
    read_appended_history,
    read_history,
    run_history_ingest,
)
from fleetlog.plans.lookups import key_range_scan, lookup
from fleetlog.sinks import tables as sinks
from fleetlog.sinks.ledger import LedgerStore
from fleetlog.sources.tables import LOG_SCHEMA, REQUEST_SCHEMA
from fleetlog.streaming.jobs import (
    HourlyCountTables,
    read_counts,
    start_history_stream,
    start_hourly_counts,
    start_state_stream,
)
from tests.logs import cells, envelope, ledger, log, record


def readings(spark, count):
    rows = [("h", 0, i, i, "d1", envelope(code=f"c{i}", device_time=f"2026-03-01 10:0{i}:00")) for i in range(count)]
    return log(spark, rows)


def test_full_ingest_takes_records_that_came_since(spark, tmp_path):
    for count in (3, 6, 3):
        tables = run_history_ingest(spark, readings(spark, count), ledger(spark, []), str(tmp_path))
    assert read_history(spark, tables.history).count() == 6


def test_batches_take_records_that_came_in_the_same_week(spark, tmp_path):
    tables = HistoryTables(str(tmp_path))
    for count in (3, 6):
        ingest_in_batches(spark, readings(spark, count), tables)
    assert read_history(spark, tables.history).count() == 6
    assert [row.until_offset for row in LedgerStore(spark, tables.ledger).read().collect()] == [6]


def test_state_merge_adds_a_new_device(spark, tmp_path):
    for devices in (["a"], ["a", "b"]):
        rows = [("r", 0, i, i, d, record(device=d)) for i, d in enumerate(devices)]
        tables = run_state_merge(spark, POSITIONS, log(spark, rows), cells(spark, []), ledger(spark, []), str(tmp_path))
    assert sorted(row.device_id for row in read_state(spark, POSITIONS, tables).collect()) == ["a", "b"]


def test_streams_with_a_new_checkpoint_keep_new_records(spark, tmp_path):
    history, hourly = HistoryTables(str(tmp_path / "history")), HourlyCountTables(str(tmp_path / "hourly"))
    for turn, count in enumerate((3, 6)):
        source = str(tmp_path / f"log-{turn}")
        readings(spark, count).write.parquet(source)
        for name, start, tables in (("h", start_history_stream, history), ("c", start_hourly_counts, hourly)):
            stream = spark.readStream.schema(LOG_SCHEMA).parquet(source)
            query = start(spark, stream, tables, str(tmp_path / f"checkpoint-{name}-{turn}"), trigger="1 second")
            query.processAllAvailable()
            query.stop()
    assert read_appended_history(spark, history.history).count() == 6
    assert read_counts(spark, hourly).agg(F.sum("records")).first()[0] == 6


def test_several_tasks_parse_a_batch_of_one_file(spark, tmp_path):
    source, tables = str(tmp_path / "log"), HistoryTables(str(tmp_path / "tables"))
    readings(spark, 9).coalesce(1).write.parquet(source)
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        stream = spark.readStream.schema(LOG_SCHEMA).parquet(source)
        query = start_history_stream(spark, stream, tables, str(tmp_path / "checkpoint"), trigger="1 second")
        query.processAllAvailable()
        query.stop()
    finally:
        spark.conf.set(setting, before)
    assert len(spark.read.parquet(f"{tables.outcomes}/*").inputFiles()) > 1
    assert read_appended_history(spark, tables.history).count() == 9


@contextmanager
def failing_to_publish(monkeypatch):
    """A merge in this block is staged and then breaks off."""
    write = sinks.write_partitioned

    def fail(*args, reshuffle=True, **kwargs):
        if not reshuffle:
            raise RuntimeError("planned failure")
        write(*args, reshuffle=reshuffle, **kwargs)

    with monkeypatch.context() as patched, pytest.raises(RuntimeError, match="planned failure"):
        patched.setattr(sinks, "write_partitioned", fail)
        yield


def test_a_merge_that_was_staged_but_not_published_is_not_lost(spark, tmp_path, monkeypatch):
    run_history_ingest(spark, readings(spark, 2), ledger(spark, []), str(tmp_path))
    with failing_to_publish(monkeypatch):
        run_history_ingest(spark, readings(spark, 4), ledger(spark, []), str(tmp_path))
    late = log(spark, [("h", 0, 9, 9, "d1", envelope(code="late", device_time="2026-03-01 11:00:00"))])
    tables = run_history_ingest(spark, late, ledger(spark, []), str(tmp_path))
    assert read_history(spark, tables.history).count() == 5


@pytest.mark.parametrize("zone", ["UTC", "Asia/Shanghai", "America/Los_Angeles"])
def test_a_range_across_midnight_holds_in_every_zone(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        times = ["2026-03-01 19:59:59", "2026-03-01 20:00:00", "2026-03-02 02:59:59", "2026-03-02 03:00:00"]
        rows = spark.range(1).select(F.explode(F.array(*map(utc_literal, times))).alias("event_time"))
        rows = rows.withColumn("event_date", utc_date(F.col("event_time")))
        assert in_time_range(rows, "2026-03-01 20:00:00", "2026-03-02 03:00:00").count() == 2
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_only_one_json_object_and_only_decimal_numbers_count(spark):
    trailing = ["}", '{"type":"ts"}', "]", "][1", " ] x", ",1", ",1]", "],0", " 0"]
    texts = ['{"type":"ts"}', '{"type":"ts"} \n', *('{"type":"ts"}' + text for text in trailing), "[1]", "x", None]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    kept = rows.where(is_json_object(parse_outer(F.col("t")), F.col("t"))).collect()
    assert sorted(row.i for row in kept) == [0, 1]
    values = ["12.5", "-1e2", "12d", "NaN", "Infinity", "1e999", "1f", "", "null", None]
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    found = rows.select("i", to_double(F.col("v")).alias("x")).where("x IS NOT NULL").collect()
    assert {row.i: row.x for row in found} == {0: 12.5, 1: -100.0}


def test_several_tasks_write_one_bucket(spark, tmp_path):
    rows = spark.range(2000).select(F.col("id").alias("device_id"), F.lit(1).alias("bucket"))
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")  # so few rows would else be written by one task
    try:
        sinks.write_partitioned(rows, str(tmp_path / "state"), "bucket", ["device_id"], by_range=False)
    finally:
        spark.conf.set(setting, before)
    assert len(list((tmp_path / "state" / "bucket=1").glob("*.parquet"))) > 1


@pytest.mark.parametrize("layout", ["range", "hash", "files"])
def test_newest_rows_are_chosen_where_they_are_written(spark, layout):
    rows = [("a", 1, "x", 1, "old"), ("a", 1, "x", 3, "new"), ("a", 1, "x", None, "undated"), ("a", 1, "y", 2, "other")]
    rows += [("b", 1, "x", 2, "b"), ("a", None, "x", 1, "old"), ("a", None, "x", 2, "new"), ("a", 2, "x", None, "undated")]
    df = spark.createDataFrame(rows, "day string, entity int, code string, seen int, name string")
    files = spark.createDataFrame([("a", 3)], "day string, files int") if layout == "files" else None
    found = sinks.laid_out(df, ["day"], ["entity"], layout == "range", files, ["entity", "code"], ["seen"])
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert (plan.count("Exchange rangepartitioning") + plan.count("Exchange hashpartitioning"), plan.count("Sort [")) == (1, 1)
    assert sorted((r.day, r.entity or 0, r.code, r.name) for r in found.collect()) == [
        ("a", 0, "x", "new"), ("a", 1, "x", "new"), ("a", 1, "y", "other"), ("a", 2, "x", "undated"), ("b", 1, "x", "b"),
    ]


def dated(spark, offset, *days, code="sn", name="temp"):
    times = [f"2026-03-{day:02d} 10:00:00" for day in days]
    rows = [("h", 0, offset + i, offset + i, "d1", envelope(code=code, name=name, device_time=t)) for i, t in enumerate(times)]
    return log(spark, rows)


def test_appended_batches_rewrite_no_file_and_compact_to_the_newest_rows(spark, tmp_path):
    tables = HistoryTables(str(tmp_path))

    def files():
        return {path: path.stat().st_mtime_ns for path in (tmp_path / "history").rglob("*.parquet")}

    ingest_batch(spark, dated(spark, 0, 1, 2), tables, "a", append=True)
    before = files()
    for turn in range(2):  # the second turn repeats the batch, as a restart does
        ingest_batch(spark, dated(spark, 5, 2, 3, name="new"), tables, "b", append=True)
    assert before.items() <= files().items()
    expected = [(1, "temp"), (2, "new"), (3, "new")]

    def found(rows):
        return sorted((row.event_date.day, row.data_name) for row in rows.collect())

    assert found(read_appended_history(spark, tables.history)) == expected
    stats = {row.event_date.day: row for row in partition_stats(spark, tables.history).collect()}
    assert [stats[day].rows for day in (1, 2, 3)] == [1, 1, 1]
    assert sum(row.files for row in stats.values()) == len(files())
    assert sum(row.bytes for row in stats.values()) == sum(path.stat().st_size for path in files())
    compact_history(spark, tables)
    assert found(read_history(spark, tables.history)) == expected


def test_a_backfill_replaces_one_date_alone(spark, tmp_path):
    tables = run_history_ingest(spark, dated(spark, 0, 1, 2, 3), ledger(spark, []), str(tmp_path))

    def names():
        return {row.event_date.day: row.data_name for row in read_history(spark, tables.history).collect()}

    history_backfill(spark, dated(spark, 0, 1, 2, 3, name="new"), tables, "2026-03-02")
    assert names() == {1: "temp", 2: "new", 3: "temp"}
    history_backfill(spark, dated(spark, 0, 1, 3, name="new"), tables, "2026-03-02")
    assert names() == {1: "temp", 3: "temp"}
    run_history_ingest(spark, dated(spark, 9, 2, name="late"), ledger(spark, []), str(tmp_path))
    assert names() == {1: "temp", 2: "late", 3: "temp"}


def test_a_compaction_that_broke_off_keeps_readings_appended_since(spark, tmp_path, monkeypatch):
    tables = HistoryTables(str(tmp_path))
    for offset in (0, 5):
        ingest_batch(spark, dated(spark, offset, 1, 2), tables, f"a{offset}", append=True)
    with failing_to_publish(monkeypatch):
        compact_history(spark, tables)
    ingest_batch(spark, dated(spark, 9, 1, 2, code="other"), tables, "b", append=True)
    compact_history(spark, tables)
    assert read_history(spark, tables.history).count() == 4


def test_a_merge_that_broke_off_does_not_undo_a_later_backfill(spark, tmp_path, monkeypatch):
    tables = run_history_ingest(spark, dated(spark, 0, 1, 2), ledger(spark, []), str(tmp_path))
    with failing_to_publish(monkeypatch):
        run_history_ingest(spark, dated(spark, 4, 2, name="merged"), ledger(spark, []), str(tmp_path))
    history_backfill(spark, dated(spark, 8, 2, name="filled"), tables, "2026-03-02")
    run_history_ingest(spark, dated(spark, 9, 3), ledger(spark, []), str(tmp_path))
    names = {row.event_date.day: row.data_name for row in read_history(spark, tables.history).collect()}
    assert names == {1: "temp", 2: "filled", 3: "temp"}


def test_lookups_read_only_requested_dates_of_a_stored_table(spark, tmp_path):
    tables = run_history_ingest(spark, dated(spark, 0, 1, 2, 3, 4), ledger(spark, []), str(tmp_path))
    asked = [(1, "33", "collection", "2026-03-02 23:00:00", "2026-03-03 12:00:00"), (2, "33", "collection", "x", "y")]
    requests = spark.createDataFrame(asked, REQUEST_SCHEMA)
    for search in (lookup, key_range_scan):
        found = search(read_history(spark, tables.history), requests)
        assert "dynamicpruning" in found._jdf.queryExecution().executedPlan().toString()
    assert [row.event_time.day for row in lookup(read_history(spark, tables.history), requests).collect()] == [3]


def test_a_stream_starts_at_the_stored_offsets(spark, tmp_path):
    rows = [("r", p, o, o, f"{p}-{o}", record(device=f"{p}-{o}")) for p in range(3) for o in range(4)]
    log(spark, rows).write.parquet(str(tmp_path / "log"))
    tables = StateTables(str(tmp_path / "tables"))
    stored = [("position-merger", "r", 0, 2), ("position-merger", "r", 1, 9), ("profile-merger", "r", 2, 3)]
    LedgerStore(spark, tables.ledger).replace(ledger(spark, stored))
    for _ in range(2):  # the second start finds the checkpoint of the first
        stream = spark.readStream.schema(LOG_SCHEMA).parquet(str(tmp_path / "log"))
        query = start_state_stream(
            spark, POSITIONS, stream, cells(spark, []), tables, str(tmp_path / "checkpoint"), "1 second", from_ledger=True
        )
        query.processAllAvailable()
        query.stop()
    devices = sorted(row.device_id for row in read_state(spark, POSITIONS, tables).collect())
    assert devices == ["0-2", "0-3", "2-0", "2-1", "2-2", "2-3"]
