"""Neighbours in time, replay out of quarantine, and warehouse loads (all rows are made up)."""

import random

from pyspark.sql import functions as F

from fleetlog.operators.timeline import with_neighbour
from fleetlog.plans.history import HISTORY_JOB, STORED_HISTORY_SCHEMA, read_history, run_history_ingest
from fleetlog.plans.upkeep import ingest_by_day, replay_bad_times
from fleetlog.plans.history import HistoryTables
from fleetlog.plans.warehouse import load_warehouse, read_warehouse
from fleetlog.sinks.files import committed_dirs
from fleetlog.sinks.rejects import read_rejects
from fleetlog.sinks.tables import MERGE, read_stored
from tests.logs import at, envelope, ledger, log


def test_neighbours_equal_a_search_through_all_rows(spark):
    rng = random.Random(5)
    rows = [(rng.choice("ab"), at(m), rng.choice([None, m])) for m in rng.sample(range(3000), 120)]
    table = spark.createDataFrame(rows, "key string, time timestamp, x int")
    for later in (False, True):
        found = with_neighbour(table, "key", ["time"], F.col("x"), "near", later=later)
        assert found.columns == ["key", "time", "x", "near"]
        for row in found.select("key", F.unix_seconds("time").alias("s"), "near").collect():
            minute = (row.s - at(0).timestamp()) / 60
            known = [x for key, _, x in rows if key == row.key and x is not None and (x > minute if later else x < minute)]
            assert row.near == ((min if later else max)(known) if known else None)


def test_one_key_with_all_rows_is_spread_over_tasks(spark):
    table = spark.range(48 * 60).select(F.lit("busy").alias("key"), F.timestamp_seconds(F.col("id") * 60).alias("time"))
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")  # so few rows would else be read by one task
    try:
        found = with_neighbour(table, "key", ["time"], F.col("time"), "last")
        tasks = found.groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.set(setting, before)
    assert len(tasks) > 4 and max(row["count"] for row in tasks) < 48 * 60 / 2


def timed(spark, *rows):
    """rows: (offset, code, device time, service time, name)."""
    return log(spark, [("h", 0, o, o, "d1", envelope(code=c, device_time=d, service_time=s, name=n)) for o, c, d, s, n in rows])


def test_a_replay_recovers_records_once_and_keeps_newer_readings(spark, tmp_path):
    good, late = "2026-03-01 10:00:00", "2026-03-02 10:00:00"
    rows = timed(
        spark,
        (0, "old", good, good, "kept"), (1, "old", "bad", good, "recovered"),
        (2, "new", "bad", good, "recovered"), (3, "new", good, good, "kept"),
        (4, "alone", "bad", late, "recovered"), (5, "lost", "bad", "bad", "none"),
    )
    tables = run_history_ingest(spark, rows, ledger(spark, []), str(tmp_path))
    gained = {row.data_code: row.replaced for row in replay_bad_times(spark, tables).collect()}
    assert gained == {"old": True, "alone": False}
    for _ in range(2):  # a second replay changes nothing
        names = {row.data_code: row.data_name for row in read_history(spark, tables.history).collect()}
        assert names == {"old": "recovered", "new": "kept", "alone": "recovered"}
        assert [row.offset for row in read_rejects(spark, tables.rejects, HISTORY_JOB).collect()] == [5]
        assert replay_bad_times(spark, tables).isEmpty()


def test_a_day_that_runs_again_inserts_nothing(spark, tmp_path):
    tables = HistoryTables(str(tmp_path))
    rows = timed(spark, *[(i, f"c{i % 3}", "2026-03-01 10:00:00", "", "x") for i in range(4)], (4, "bad", "bad", "", "x"))
    reports = [tuple(row)[1:] for _ in range(2) for row in ingest_by_day(spark, rows, tables).collect()]
    assert reports == [(5, 1, 3, 0, 1, 3), (5, 1, 0, 3, 1, 3)]
    assert read_stored(spark, tables.history, STORED_HISTORY_SCHEMA).count() == 3


def test_days_rewrite_no_stored_rows_until_the_last_one(spark, tmp_path):
    tables = HistoryTables(str(tmp_path))
    same, other = "2026-03-01 10:00:00", "2026-03-02 10:00:00"
    rows = [("h", 0, i, 1440 * i, "d1", envelope(code=c, device_time=t, name=f"n{i}"))
            for i, (c, t) in enumerate([("a", same), ("b", same), ("a", same), ("c", other), ("c", "bad")])]
    report = [tuple(row)[1:] for row in ingest_by_day(spark, log(spark, rows), tables).collect()]
    assert report == [(1, 0, 1, 0, 1, 1), (1, 0, 1, 0, 1, 2), (1, 0, 0, 1, 1, 2), (1, 0, 1, 0, 1, 3), (1, 1, 0, 0, 0, 3)]
    assert {row.data_code: row.data_name for row in read_history(spark, tables.history).collect()} == {"a": "n2", "b": "n1", "c": "n3"}
    assert len(committed_dirs(spark, tables.staging, MERGE)) == 1


def test_a_load_keeps_equal_rows_and_moves_replaced_ones(spark, tmp_path):
    first, second = "2026-03-01 10:00:00", "2026-03-05 10:00:00"
    loaded = timed(spark, (0, "a", first, first, "x"), (1, "b", first, first, "x"), (2, "c", first, second, "x"))

    def days():
        return sorted((row.day, row.dataname) for row in read_warehouse(spark, str(tmp_path)).collect())

    for _ in range(2):
        load_warehouse(spark, loaded, str(tmp_path))
        assert days() == [("01", "x"), ("01", "x"), ("05", "x")]
    load_warehouse(spark, timed(spark, (9, "c", first, first, "moved")), str(tmp_path))
    assert days() == [("01", "moved"), ("01", "x"), ("01", "x")]
