"""Smaller building blocks: filters, JSON leaves, zones, digests, ranges, offsets."""

import datetime as dt
import json
import tempfile

from pyspark.sql import functions as F

from fleetlog.functions.json_paths import json_leaves
from fleetlog.functions.keys import digest
from fleetlog.functions.times import day_label, epoch_seconds, hour_label, millis_to_timestamp, parse_local_time
from fleetlog.operators.envelopes import filter_message_type, parse_envelopes
from fleetlog.operators.history import history_range, reading_names
from fleetlog.operators.offsets import for_groups, kafka_starting_offsets, partition_bounds, starting_offsets
from fleetlog.operators.records import filter_data_code
from fleetlog.plans.history import STORED_HISTORY_SCHEMA, HistoryTables, ingest_batch
from fleetlog.plans.warehouse import scan_warehouse_day
from fleetlog.sinks.tables import read_stored
from fleetlog.sources.tables import envelope_log, warehouse_readings
from tests.logs import envelope, ledger, log, record


def test_filters_ignore_case_without_trimming(spark):
    env = log(spark, [("t", 0, i, i, "k", envelope(type_=t)) for i, t in enumerate(["ts", "TS", " ts", "alarm"])])
    assert sorted(r.offset for r in filter_message_type(parse_envelopes(env)).collect()) == [0, 1]
    rec = log(spark, [("c", 0, i, i, "k", record(code=c)) for i, c in enumerate(["deviceMsg", "DEVICEMSG", "deviceMsg ", "temp"])])
    assert sorted(r.offset for r in filter_data_code(rec).collect()) == [0, 1]


def test_json_leaves_at_any_depth(spark):
    df = spark.createDataFrame([('{"a":{"b":{"c":{"d":"4"}},"x":1},"y":"top"}',), ("not json",)], "v string")
    got = df.select(*json_leaves(F.col("v"), {"d4": "a.b.c.d", "d2": "a.x", "d1": "y", "missing": "a.q"})).collect()
    assert tuple(got[0]) == ("4", "1", "top", None)
    assert tuple(got[1]) == (None, None, None, None)


def test_zone_aware_parse_and_millis_labels(spark):
    df = spark.createDataFrame([("2020-04-01 14:01:23", "1585749683000")], "t string, m string")
    r = df.select(
        epoch_seconds(parse_local_time(F.col("t"), "+08:00")).alias("p8"),
        epoch_seconds(parse_local_time(F.col("t"), "Asia/Shanghai")).alias("sh"),
        day_label(millis_to_timestamp(F.col("m"))).alias("d"),
        hour_label(millis_to_timestamp(F.col("m"))).alias("h"),
        digest(F.lit("sn"), 12).alias("g"),
    ).first()
    assert (r.p8, r.sh, r.d, r.h) == (1585720883, 1585720883, "20200401", "2020-04-01-14")
    assert r.g == "afbe94cd" + r.g[8:] and len(r.g) == 12


def test_history_range_prunes_and_filters(spark, small):
    tables = HistoryTables(tempfile.mkdtemp(prefix="range-"))
    ingest_batch(spark, envelope_log(spark, small), tables, "full")
    stored = read_stored(spark, tables.history, STORED_HISTORY_SCHEMA)
    some = stored.select("business_sys_id", "instruction_type", "event_time").orderBy("event_time").first()
    start = some.event_time.strftime("%Y-%m-%d %H:%M:%S")
    end = (some.event_time + dt.timedelta(days=2)).strftime("%Y-%m-%d %H:%M:%S")
    got = history_range(stored, some.business_sys_id, some.instruction_type, start, end)
    want = stored.where(
        (F.col("business_sys_id") == some.business_sys_id)
        & (F.col("instruction_type") == some.instruction_type)
        & (F.col("event_time") >= F.lit(some.event_time))
        & (F.col("event_time") < F.lit(some.event_time + dt.timedelta(days=2)))
    )
    assert got.count() == want.count() > 0
    assert reading_names(got).columns == ["row_key", "data_name"]
    plan = spark._jvm.PythonSQLUtils.explainString(got._jdf.queryExecution(), "formatted")
    assert "PartitionFilters" in plan


def test_warehouse_day_scan(spark, small):
    w = warehouse_readings(spark, small)
    got = scan_warehouse_day(w, "2026", "03", "15")
    assert got.count() == w.where("year = '2026' AND month = '03' AND day = '15'").count()


def test_kafka_starting_offsets_name_every_partition(spark):
    logs = log(spark, [("t", p, o, o, "k", "x") for p in (0, 1, 2) for o in (10, 11, 12)])
    led = ledger(spark, [("g", "t", 0, 11), ("g", "t", 1, 5)])
    seed = starting_offsets(for_groups(partition_bounds(logs), ["g"]), led)
    assert json.loads(kafka_starting_offsets(seed, "g")) == {"t": {"0": 11, "1": -2, "2": -2}}


def test_ledger_ignores_an_uncommitted_version(spark, tmp_path):
    from fleetlog.sinks.ledger import LedgerStore

    store = LedgerStore(spark, str(tmp_path / "ledger"))
    store.replace(ledger(spark, [("g", "t", 0, 5)]))
    store.commit(ledger(spark, [("g", "t", 0, 9), ("g", "t", 1, 3)]))
    # a version whose write never committed (no _SUCCESS marker), as after a crash
    broken = tmp_path / "ledger" / "v=00000099"
    broken.mkdir()
    (broken / "part-00000.parquet").write_bytes(b"not parquet")
    assert sorted(tuple(r) for r in store.read().collect()) == [("g", "t", 0, 9), ("g", "t", 1, 3)]
    store.commit(ledger(spark, [("g", "t", 1, 7)]), monotonic=True)
    store.commit(ledger(spark, [("g", "t", 1, 4)]), monotonic=True)
    assert sorted(tuple(r) for r in store.read().collect()) == [("g", "t", 0, 9), ("g", "t", 1, 7)]
