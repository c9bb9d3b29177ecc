"""Compare a Spark DataFrame with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import json
import math
import os
from collections import Counter

import duckdb

from tests.conftest import TABLES


def duck_rows(sql: str, tables_dir: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def _norm(value, column: str):
    if value is None:
        return None
    if column == "data_json":
        return json.dumps(json.loads(value), sort_keys=True)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 6)
    if isinstance(value, (list, tuple)):
        return tuple(value)
    if hasattr(value, "__int__") and not isinstance(value, (bool, str)):
        try:
            return int(value) if int(value) == value else float(value)
        except (TypeError, ValueError):
            return value
    return value


def normalise(rows, columns) -> Counter:
    return Counter(tuple(_norm(v, c) for v, c in zip(row, columns)) for row in rows)


def assert_same(df, sql: str, tables_dir: str) -> None:
    columns = df.columns
    got = normalise(df.collect(), columns)
    want = normalise(duck_rows(sql, tables_dir), columns)
    missing = want - got
    extra = got - want
    assert not missing and not extra, f"missing {list(missing.items())[:5]} extra {list(extra.items())[:5]}"
