"""Builders of small message logs for hand-written cases (all content is made up)."""

from __future__ import annotations

import datetime as dt
import json

from fleetlog.sources.tables import CELL_SCHEMA, LEDGER_SCHEMA, LOG_SCHEMA

BASE = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def at(minutes: float) -> dt.datetime:
    return BASE + dt.timedelta(minutes=minutes)


def log(spark, rows):
    """rows: (topic, partition, offset, arrival minute, key, value)."""
    return spark.createDataFrame([(t, p, o, at(m), k, v) for t, p, o, m, k, v in rows], LOG_SCHEMA)


def envelope(type_="ts", bsid="33", instr="collection", code="sn", device="d1", device_time="2026-03-01 10:00:00",
             service_time="2026-03-01 10:00:05", name="temp", drop=()):
    msg = {
        "instructionType": instr,
        "dataCode": code,
        "dataName": name,
        "deviceType": "1031",
        "deviceID": device,
        "deviceTime": device_time,
        "serviceTime": service_time,
        "value": "1.50",
    }
    for k in drop:
        msg.pop(k, None)
    data = {"businessSysId": bsid, "content": {"msg": msg}}
    if "businessSysId" in drop:
        data.pop("businessSysId")
    out = {"type": type_, "data": data}
    if "type" in drop:
        out.pop("type")
    return json.dumps(out)


def record(device="d1", device_time="2026-03-01 10:00:00", service_time="2026-03-01 10:00:02", code="temp", payload="21",
           lon="120.5", lat="30.5", fields=14):
    parts = ["m1", "shadow", "1031", "7", "collection", code, payload, device_time, service_time, "1501", "1100001", lon, lat, device]
    if fields < 14:
        parts = parts[:fields]
    elif fields > 14:
        parts = parts + [f"x{i}" for i in range(fields - 14)]
    return "|".join(parts)


def cells(spark, rows):
    """rows: (table_name, row_key, qualifier, value)."""
    return spark.createDataFrame([(t, k, "info", q, BASE, v) for t, k, q, v in rows], CELL_SCHEMA)


def ledger(spark, rows):
    return spark.createDataFrame(rows, LEDGER_SCHEMA)
