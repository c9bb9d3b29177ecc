"""Approximate queries against exact answers, within their stated error."""

import collections
import json
import math
import os

import duckdb

from fleetlog.plans import history, offsets
from tests.compare import duck_rows


def test_distinct_devices_within_five_percent(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    got = {r.arrival_day: r.devices for r in offsets.distinct_devices_daily_approx(spark, tables).collect()}
    exact = duck_rows(
        """
        WITH ids AS (
            SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS d,
                   CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT'
                        THEN json_extract_string(value, '$.data.content.msg.deviceID') END AS id
            FROM envelope_log
            UNION ALL
            SELECT CAST(timezone('UTC', "timestamp") AS DATE),
                   CASE WHEN len(string_split(value, '|')) >= 14 THEN string_split(value, '|')[14] END
            FROM record_log
        )
        SELECT d, count(DISTINCT id) FROM ids WHERE id IS NOT NULL AND id <> '' GROUP BY d
        """,
        tables,
    )
    assert set(got) == {d for d, _ in exact}
    for d, n in exact:
        assert abs(got[d] - n) <= 0.05 * n


def test_envelope_field_census_by_brute_force(spark, small):
    got = {r.field: (r.envelopes, r.empty_or_null, r.expected) for r in history.envelope_field_census(spark, small).collect()}
    con = duckdb.connect()
    values = con.execute(
        f"SELECT DISTINCT topic, \"partition\", \"offset\", value FROM read_parquet('{small}/envelope_log.parquet')"
    ).fetchall()
    want = collections.defaultdict(lambda: [0, 0])
    expected = {"instructionType", "dataCode", "dataName", "deviceType", "deviceID", "deviceTime", "serviceTime"}
    for *_, v in values:
        try:
            obj = json.loads(v)
        except (TypeError, ValueError):
            continue
        msg = None
        if isinstance(obj, dict) and isinstance(obj.get("data"), dict) and isinstance(obj["data"].get("content"), dict):
            msg = obj["data"]["content"].get("msg")
        if not isinstance(msg, dict):
            continue
        for k, x in msg.items():
            want[k][0] += 1
            if x is None or x == "" or x == "null":
                want[k][1] += 1
    assert got == {k: (a, b, k in expected) for k, (a, b) in want.items()}


def test_field_census_survives_a_repeated_key(spark, tmp_path):
    from fleetlog.sources.tables import LOG_SCHEMA
    from tests.logs import at

    # made-up envelopes; the second repeats the key "a" inside the message body
    values = [
        '{"type":"ts","data":{"content":{"msg":{"a":"1","b":""}}}}',
        '{"type":"ts","data":{"content":{"msg":{"a":"null","a":"2","c":null}}}}',
        '{"type":"ts","data":{"content":{"msg":"not an object"}}}',
    ]
    rows = [("t", 0, i, at(i), "k", v) for i, v in enumerate(values)]
    folder = tmp_path / "tables"
    spark.createDataFrame(rows, LOG_SCHEMA).write.parquet(str(folder / "envelope_log.parquet"))
    got = {r.field: (r.envelopes, r.empty_or_null) for r in history.envelope_field_census(spark, str(folder)).collect()}
    assert got["a"][0] == 2 and got["b"] == (1, 1) and got["c"] == (1, 1)
