"""Hand-written cases for validation, winners, ranges and offsets (made-up messages)."""

import datetime as dt

from fleetlog.operators.envelopes import classify_envelopes
from fleetlog.operators.history import history_from_log
from fleetlog.operators.offsets import offset_marks, resume
from fleetlog.operators.records import classify_positions, classify_profiles, position_candidates, profile_candidates
from fleetlog.operators.state import merge_positions, merge_profiles, stored_positions
from fleetlog.plans.lookups import key_range_scan, lookup
from fleetlog.plans.warehouse import slice_day
from fleetlog.sources.tables import REQUEST_SCHEMA, WAREHOUSE_SCHEMA
from tests.logs import cells, envelope, ledger, log, record

T = "tele"
R = "coll"


def reasons(df):
    return {r.offset: (r.status, r.reason) for r in df.select("offset", "status", "reason").collect()}


def test_envelope_reasons(spark):
    rows = [
        (T, 0, 1, 1, "k", envelope()),
        (T, 0, 2, 2, "k", '{"type":"ts","data":{"busi'),  # truncated
        (T, 0, 3, 3, "k", None),
        (T, 0, 4, 4, "k", envelope(drop=("type",))),
        (T, 0, 5, 5, "k", envelope(type_="alarm")),
        (T, 0, 6, 6, "k", envelope(type_=" ts")),
        (T, 0, 7, 7, "k", envelope(type_="TS", drop=("dataCode",))),
        (T, 0, 8, 8, "k", envelope(drop=("businessSysId",))),
        (T, 0, 9, 9, "k", envelope(device_time="2026-02-30 00:00:00")),
        (T, 0, 10, 10, "k", envelope(device_time="", service_time="2026-03-01 10:00:05")),
        (T, 0, 11, 11, "k", envelope(drop=("deviceTime",))),
        (T, 0, 12, 12, "k", envelope(device_time="null", service_time="bad")),
        (T, 0, 13, 13, "k", envelope(device_time="2026-3-1 10:00:00")),
        (T, 0, 14, 14, "k", envelope(device_time="2026-03-01 10:00:00.456")),
        (T, 0, 15, 15, "k", "28"),
    ]
    got = reasons(classify_envelopes(log(spark, rows)))
    assert got == {
        1: ("kept", None),
        2: ("rejected", "bad_json"),
        3: ("rejected", "bad_json"),
        4: ("rejected", "missing_type"),
        5: ("dropped", None),
        6: ("dropped", None),
        7: ("rejected", "missing_key"),
        8: ("rejected", "missing_key"),
        9: ("rejected", "bad_time"),
        10: ("kept", None),
        11: ("kept", None),
        12: ("rejected", "bad_time"),
        13: ("rejected", "bad_time"),
        14: ("kept", None),
        15: ("rejected", "bad_json"),
    }


def test_record_reasons(spark):
    rows = [
        (R, 0, 1, 1, "k", record(fields=13)),
        (R, 0, 2, 2, "k", record(fields=14)),
        (R, 0, 3, 3, "k", record(fields=15)),
        (R, 0, 4, 4, "k", record(device="")),
        (R, 0, 5, 5, "k", record(device_time="")),
        (R, 0, 6, 6, "k", record(device_time="null")),
        (R, 0, 7, 7, "k", record(payload="2|1")),  # a pipe inside the payload shifts the time
        (R, 0, 8, 8, "k", record(code="deviceMsg", payload="28")),
        (R, 0, 9, 9, "k", record(code="DEVICEMSG", payload='{"softVersion":"s1"}')),
        (R, 0, 10, 10, "k", record(code="deviceMsg ", payload='{"softVersion":"s1"}')),
    ]
    pos = reasons(classify_positions(log(spark, rows)))
    assert pos == {
        1: ("rejected", "short_record"),
        2: ("kept", None),
        3: ("kept", None),
        4: ("rejected", "missing_key"),
        5: ("rejected", "bad_time"),
        6: ("rejected", "bad_time"),
        7: ("rejected", "bad_time"),
        8: ("kept", None),
        9: ("kept", None),
        10: ("kept", None),
    }
    prof = reasons(classify_profiles(log(spark, rows)))
    assert prof[8] == ("rejected", "bad_json")
    assert prof[9] == ("kept", None)
    assert prof[10] == ("dropped", None)
    assert prof[2] == ("dropped", None)


def test_good_bad_good_in_one_partition(spark):
    rows = [(R, 0, 1, 1, "k", record()), (R, 0, 2, 2, "k", "broken"), (R, 0, 3, 3, "k", record(device="d2"))]
    got = reasons(classify_positions(log(spark, rows)))
    assert [got[i][0] for i in (1, 2, 3)] == ["kept", "rejected", "kept"]


def latest(spark, log_rows, cell_rows=None):
    cand = position_candidates(log(spark, log_rows))
    stored = stored_positions(cells(spark, cell_rows)) if cell_rows else None
    return {r.device_id: r for r in merge_positions(cand, stored).collect()}


def test_stored_newer_row_stays(spark):
    stored = [("device_position", "d1", "dTime", "2026-03-01 10:00:00"), ("device_position", "d1", "jingdu", "1.0")]
    got = latest(spark, [(R, 0, 1, 1, "k", record(device_time="2026-03-01 09:00:00"))], stored)
    assert got["d1"].device_time == dt.datetime(2026, 3, 1, 10, 0) and got["d1"].longitude == 1.0


def test_equal_times_greater_arrival_wins_in_either_order(spark):
    a = (R, 0, 1, 5, "k", record(lon="1.0"))
    b = (R, 1, 1, 9, "k", record(lon="2.0"))
    assert latest(spark, [a, b])["d1"].longitude == 2.0
    assert latest(spark, [b, a])["d1"].longitude == 2.0


def test_newer_row_without_coordinates_wins_whole(spark):
    rows = [
        (R, 0, 1, 1, "k", record(device_time="2026-03-01 09:00:00")),
        (R, 0, 2, 2, "k", record(device_time="2026-03-01 10:00:00", lon="null", lat="")),
    ]
    got = latest(spark, rows)["d1"]
    assert got.longitude is None and got.latitude is None


def test_log_row_beats_stored_row_on_equal_time_and_bad_stored_time_ranks_last(spark):
    stored = [
        ("device_position", "d1", "dTime", "2026-03-01 10:00:00"),
        ("device_position", "d1", "jingdu", "9.0"),
        ("device_position", "d2", "dTime", "null"),
        ("device_position", "d3", "dTime", "null"),
    ]
    rows = [(R, 0, 1, 1, "k", record(lon="1.0")), (R, 0, 2, 2, "k", record(device="d2", device_time="2000-01-01 00:00:00"))]
    got = latest(spark, rows, stored)
    assert got["d1"].longitude == 1.0
    assert got["d2"].device_time == dt.datetime(2000, 1, 1)
    assert got["d3"].device_time is None


def test_profile_attributes_keep_their_own_columns(spark):
    payload = '{"softVersion":"s9","hardwareVersion":"h9","deliveryMethod":"push","version":"3"}'
    rows = [(R, 0, 1, 1, "k", record(code="deviceMsg", payload=payload, lat="30.5"))]
    got = merge_profiles(profile_candidates(log(spark, rows)), None).first()
    assert (got.soft_version, got.hardware_version, got.delivery_method, got.protocol_version) == ("s9", "h9", "push", "3")
    assert got.latitude == 30.5 and got.router_id == "1100001" and got.router_type == "1501" and got.device_type == "1031"


def test_history_same_identity_later_arrival_wins_and_colliding_digests_stay_apart(spark):
    rows = [
        (T, 0, 1, 1, "k", envelope(device="d1")),
        (T, 1, 1, 2, "k", envelope(device="d2")),
        (T, 0, 2, 3, "k", envelope(bsid="107770")),
        (T, 0, 3, 4, "k", envelope(bsid="163228")),
        (T, 0, 1, 1, "k", envelope(device="d1")),  # a copy of offset 1
    ]
    h = history_from_log(log(spark, rows)).collect()
    by_bsid = {}
    for r in h:
        by_bsid.setdefault(r.business_sys_id, []).append(r)
    assert len(by_bsid["33"]) == 1 and by_bsid["33"][0].device_id == "d2"
    assert by_bsid["107770"][0].row_key == by_bsid["163228"][0].row_key


def _requests(spark, rows):
    return spark.createDataFrame(rows, REQUEST_SCHEMA)


def test_lookup_is_half_open_and_crosses_midnight(spark):
    times = ["2020-04-01 14:01:22", "2020-04-01 14:01:23", "2020-04-01 14:02:22", "2020-04-01 14:02:23", "2020-04-01 23:59:59", "2020-04-02 00:00:01"]
    rows = [(T, 0, i, i, "k", envelope(device_time=t)) for i, t in enumerate(times)]
    h = history_from_log(log(spark, rows))
    req = _requests(spark, [
        (1, "33", "collection", "2020-04-01 14:01:23", "2020-04-01 14:02:23"),
        (2, "33", "collection", "2020-04-01 23:00:00", "2020-04-02 01:00:00"),
        (3, "33", "collection", "2020-04-01 15:00:00", "2020-04-01 15:00:00"),
        (4, "33", "collection", "2020-04-01 15:00:00", "2020-04-01 14:00:00"),
        (5, "33", "collection", "bad", "2020-04-01 14:00:00"),
        (6, "99", "collection", "2020-04-01 00:00:00", "2020-04-02 00:00:00"),
    ])
    got = sorted((r.request_id, r.event_time.isoformat()) for r in lookup(h, req).collect())
    assert got == [
        (1, "2020-04-01T14:01:23"),
        (1, "2020-04-01T14:02:22"),
        (2, "2020-04-01T23:59:59"),
        (2, "2020-04-02T00:00:01"),
    ]
    scan = sorted((r.request_id, r.row_key) for r in key_range_scan(h, req).collect())
    assert [s[0] for s in scan] == [1, 1, 2]


def test_warehouse_window_is_open_at_both_ends(spark):
    base = ["d", "1024", "view", "1", None, "x", "2026", "03", "15"]
    rows = []
    for t in ["2026-03-15 13:50:00", "2026-03-15 13:50:01", "2026-03-15 15:49:59", "2026-03-15 15:50:00", None]:
        r = list(base)
        r[4] = t
        rows.append(tuple(r))
    w = spark.createDataFrame(rows, WAREHOUSE_SCHEMA)
    got = sorted(r.devicetime for r in slice_day(w, "1024", "2026", "03", "15", "view", "2026-03-15 13:50:00", "2026-03-15 15:50:00").collect())
    assert got == ["2026-03-15 13:50:01", "2026-03-15 15:49:59"]


def test_resume_reads_stored_partition_from_offset_and_unknown_from_start(spark):
    rows = [(T, p, o, o, "k", envelope()) for p in (0, 1) for o in range(3, 9)]
    led = ledger(spark, [("g", T, 0, 5), ("other", T, 1, 7)])
    got = sorted((r.partition, r.offset) for r in resume(log(spark, rows), led, "g").collect())
    assert got == [(0, o) for o in range(5, 9)] + [(1, o) for o in range(3, 9)]


def test_offsets_advance_when_every_record_is_filtered(spark):
    rows = [(T, 0, o, o, "k", envelope(type_="alarm")) for o in (10, 11, 12)]
    m = offset_marks(log(spark, rows)).first()
    assert m.next_offset == 13 and m.records == 3


def test_only_standard_json_objects_parse(spark):
    rows = [
        (T, 0, 1, 1, "k", '{"type":"ts"} trailing'),
        (T, 0, 2, 2, "k", "{'type':'ts'}"),
        (T, 0, 3, 3, "k", '{"type":"alarm"}  \n'),
        (R, 0, 4, 4, "k", record(code="deviceMsg", payload="{'softVersion':'s'}")),
        (R, 0, 5, 5, "k", record(code="deviceMsg", payload='{"softVersion":"s"} x')),
    ]
    env = reasons(classify_envelopes(log(spark, rows[:3])))
    assert env == {1: ("rejected", "bad_json"), 2: ("rejected", "bad_json"), 3: ("dropped", None)}
    prof = reasons(classify_profiles(log(spark, rows[3:])))
    assert prof == {4: ("rejected", "bad_json"), 5: ("rejected", "bad_json")}


def test_quarantine_splits_kept_and_rejected(spark):
    from fleetlog.sinks.rejects import quarantine

    rows = [(R, 0, 1, 1, "k", record()), (R, 0, 2, 2, "k", "broken"), (R, 0, 3, 3, "k", record(device=""))]
    kept, rejected = quarantine(classify_positions(log(spark, rows)), "position")
    assert [r.offset for r in kept.collect()] == [1]
    assert sorted((r.job, r.offset, r.reason) for r in rejected.collect()) == [
        ("position", 2, "short_record"),
        ("position", 3, "missing_key"),
    ]
