"""The archive, the live board and last reported values on small logs (all messages are made up)."""

import json

from pyspark.sql import functions as F

from fleetlog.operators.history import history_from_log
from fleetlog.plans.archive import archive_contents, archive_log, read_archive
from fleetlog.plans.current import last_reported
from fleetlog.plans.history import HistoryTables, compaction_report, ingest_batch, read_appended_history, read_history
from fleetlog.sources.tables import LOG_SCHEMA
from fleetlog.streaming.board import BoardTables, board_rows, read_board, start_device_board
from tests.compare import normalise
from tests.logs import envelope, log, record

DAY = 24 * 60


def rows_of(df):
    return normalise(df.collect(), df.columns)


def messages(spark, offsets):
    values = [None, "not json", "", *[envelope(code=f"c{i}", device=f"d{i % 3}") for i in range(7)]]
    return log(spark, [("h", 0, i, i * DAY / 4, None if i % 4 else "k", values[i]) for i in offsets])


def test_an_archive_takes_each_record_once(spark, tmp_path):
    archive, everything = str(tmp_path / "archive"), messages(spark, range(10))
    for part in (messages(spark, [0, 1, 2, 3, 3]), messages(spark, range(2, 7)), everything, everything):
        archive_log(spark, part, archive)
    archived = read_archive(spark, archive)
    assert rows_of(archived) == rows_of(everything)
    assert rows_of(history_from_log(archived)) == rows_of(history_from_log(everything))
    first = archive_contents(spark, archive).orderBy("arrival_day").first()
    assert (first.topic, first.records, first.null_values, first.value_bytes) == ("h", 4, 1, 8 + len(envelope()))


def test_an_archive_of_an_empty_log_is_empty(spark, tmp_path):
    for _ in range(2):
        archive_log(spark, log(spark, []), str(tmp_path / "archive"))
    assert archive_contents(spark, str(tmp_path / "archive")).count() == 0


def test_the_live_board_equals_one_pass_over_both_logs(spark, tmp_path):
    sent = [("h", 0, i, i, "k", envelope(device=f"d{i % 4}", device_time=f"2026-03-01 10:0{9 - i}:00")) for i in range(8)]
    sent += [("h", 0, 8, 8, "k", envelope(type_="other", device="quiet")), ("h", 0, 9, 9, "k", envelope(device=""))]
    placed = [("r", 0, i, 20 - i, "k", record(device=f"d{i % 5}", device_time=f"2026-03-01 10:0{i % 7}:00", lon="" if i == 6 else "1.5")) for i in range(10)]
    streams = []
    for name, rows in (("envelopes", sent), ("records", placed)):
        for i in range(3):
            log(spark, rows[i::3]).coalesce(1).write.parquet(str(tmp_path / name / f"part={i}"))
        source = spark.readStream.schema(LOG_SCHEMA).option("maxFilesPerTrigger", "1")
        streams.append(source.parquet(str(tmp_path / name / "*")))
    tables = BoardTables(str(tmp_path / "tables"), buckets=2)
    failed = []

    def fail_once(batch_id):
        if batch_id == "epoch-1" and not failed:
            failed.append(batch_id)
            raise RuntimeError("planned failure")

    for _ in range(2):
        query = start_device_board(spark, *streams, tables, str(tmp_path / "checkpoint"), "1 second", fail_once)
        try:
            query.processAllAvailable()
        except Exception as error:
            assert "planned failure" in str(error)
        query.stop()
    assert failed
    board = read_board(spark, tables)
    assert rows_of(board) == rows_of(board_rows(log(spark, sent), log(spark, placed)))
    assert {row.device_id for row in board.collect()} == {"d0", "d1", "d2", "d3", "d4", "quiet"}


def test_compaction_merges_small_files_and_drops_replaced_rows(spark, tmp_path):
    tables = HistoryTables(str(tmp_path))
    for turn in range(3):
        rows = [("h", 0, turn * 4 + i, turn * 4 + i, "k", envelope(code=f"c{i}", name=f"turn {turn}")) for i in range(4)]
        rows.append(("h", 0, 100 + turn, 100, "k", envelope(code=f"new{turn}", device_time="2026-03-02 10:00:00")))
        ingest_batch(spark, log(spark, rows), tables, f"turn-{turn}", append=True)
    before = rows_of(read_appended_history(spark, tables.history))
    report = {str(row.event_date): row for row in compaction_report(spark, tables).collect()}
    assert [report["2026-03-01"][name] for name in ("rows", "stored_before", "files_after")] == [4, 12, 1]
    assert [report["2026-03-02"][name] for name in ("rows", "stored_before", "files_before", "files_after")] == [3, 3, 3, 1]
    assert rows_of(read_history(spark, tables.history)) == before
    again = compaction_report(spark, tables).collect()
    assert all(row.files_before == row.files_after == 1 and row.rows == row.stored_before for row in again)


def test_values_last_reported_at_a_moment(spark):
    def reading(system, code, time, value):
        body = json.dumps({"content": {"msg": {"value": value}}})
        return (system, "collection", code, time, f"{code}{time}", "d1", body)

    rows = [reading("a", "x", 1, "1"), reading("a", "x", 5, "2"), reading("a", "x", 9, None), reading("a", "y", 7, "3"), reading("b", "x", 1, "4")]
    columns = "business_sys_id string, instruction_type string, data_code string, hour int, row_key string, device_id string, data_json string"
    history = spark.createDataFrame(rows, columns).withColumn("event_time", F.timestamp_seconds(F.col("hour") * 3600))
    history = history.withColumn("event_date", F.to_date("event_time"))
    asked = spark.createDataFrame([("a", "collection", m) for m in (0, 1, 6, 8, 8, 9, 1000)], "business_sys_id string, instruction_type string, m int")
    found = last_reported(history, asked.select("business_sys_id", "instruction_type", F.timestamp_seconds(F.col("m") * 3600).alias("moment")))
    got = {(int(row.moment.timestamp()) // 3600, row.data_code): row.value for row in found.collect()}
    assert got == {
        (1, "x"): "1", (6, "x"): "2", (8, "x"): "2", (8, "y"): "3", (9, "x"): None, (9, "y"): "3", (1000, "x"): None, (1000, "y"): "3",
    }
    assert last_reported(history, asked.limit(0).select("business_sys_id", "instruction_type", F.timestamp_seconds("m").alias("moment"))).count() == 0
