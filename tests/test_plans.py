"""Physical plans: pushdown, pruning, partial aggregation, no Python evaluation."""

import tempfile

from fleetlog.plans import devices, history, lookups, offsets, warehouse
from fleetlog.plans.history import HistoryTables, device_range, ingest_batch, read_stored, STORED_HISTORY_SCHEMA
from fleetlog.sources.tables import envelope_log


def plan_text(df) -> str:
    jvm = df.sparkSession._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_warehouse_slice_pushes_filters_into_the_scan(spark, small):
    text = plan_text(warehouse.warehouse_slice(spark, small))
    assert "PushedFilters" in text and "EqualTo(dtype,1031)" in text and "GreaterThan(devicetime" in text


def test_device_range_prunes_date_partitions(spark, small):
    tables = HistoryTables(tempfile.mkdtemp(prefix="plan-"))
    ingest_batch(spark, envelope_log(spark, small), tables, "full")
    stored = read_stored(spark, tables.history, STORED_HISTORY_SCHEMA)
    text = plan_text(device_range(stored, "x", "2026-03-10 00:00:00", "2026-03-11 00:00:00"))
    assert "PartitionFilters" in text and "event_date" in text.split("PartitionFilters")[1][:200]


def test_no_python_evaluation_in_query_plans(spark, small):
    for df in (
        history.envelope_parse(spark, small),
        devices.latest_profiles(spark, small),
        lookups.history_lookup(spark, small),
        offsets.consumer_lag(spark, small),
        history.lateness_quantiles(spark, small),
    ):
        text = plan_text(df)
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_latest_position_aggregates_before_the_shuffle(spark, small):
    text = plan_text(devices.latest_positions(spark, small))
    assert "partial_max_by" in text


def test_top3_limits_rows_before_the_shuffle(spark, small):
    df = devices.recent_positions_top3(spark, small)
    text = df._jdf.queryExecution().optimizedPlan().toString()
    assert "WindowGroupLimit" in text


def test_warehouse_day_scan_prunes_day_partitions(spark, small, tmp_path):
    from fleetlog.plans.warehouse import scan_warehouse_day, slice_day
    from fleetlog.sources.tables import WAREHOUSE_SCHEMA, warehouse_readings

    folder = str(tmp_path / "warehouse")
    warehouse_readings(spark, small).write.partitionBy("year", "month", "day").parquet(folder)
    stored = spark.read.schema(WAREHOUSE_SCHEMA).parquet(folder)
    day = scan_warehouse_day(stored, "2026", "03", "15")
    text = plan_text(day)
    partition_filters = text.split("PartitionFilters")[1].split("\n")[0]
    assert "day#" in partition_filters and "month#" in partition_filters
    sliced = slice_day(stored, "1031", "2026", "03", "15", "cabin_temp", "2026-03-15 13:50:00", "2026-03-15 15:50:00")
    text = plan_text(sliced)
    assert "PushedFilters" in text and "EqualTo(dataname,cabin_temp)" in text
    assert day.count() == warehouse_readings(spark, small).where("year='2026' AND month='03' AND day='15'").count()
