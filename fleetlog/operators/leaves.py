"""The leaves of JSON documents of any shape: where they lie and what type they have.

Spark's JSON functions need the paths beforehand, and its variant type opens one level per
step and refuses repeated keys.  Here each document is read once, and what a task has seen is
added up before anything is shuffled: one row per path and type, however many documents.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Paths that a task holds before it hands them on, for producers that use ids as keys.
MAX_HELD_PATHS = 100_000


def _no_json(name: str) -> None:
    raise ValueError(f"{name} is no JSON value")


#: Numbers are told from texts, not kept: as floats they may have any length.
_DECODER = json.JSONDecoder(parse_int=float, parse_constant=_no_json)
_TYPES = {str: "string", float: "number", bool: "boolean", type(None): "null", dict: "object", list: "array"}


def json_object(text: str | None) -> dict | None:
    """The object that ``text`` is, or None if it is anything else or nested too deeply to read."""
    try:
        found = _DECODER.decode(text or "")
    except (ValueError, RecursionError):
        return None
    return found if isinstance(found, dict) else None


def leaf_counts(document: dict) -> Counter[tuple[str, str]]:
    """How many leaves of each path and type the document has.

    A path joins the keys by ``.`` and has ``[]`` for every array on the way.  Half a surrogate
    pair, which only an escape can hold, has no UTF-8 form and becomes ``?``.
    """
    found: Counter[tuple[str, str]] = Counter()
    waiting = [("", "", document)]  # path, what precedes a key below it, value
    while waiting:
        path, before, value = waiting.pop()
        if value and isinstance(value, dict):
            waiting += [(before + key, f"{before}{key}.", below) for key, below in value.items()]
        elif value and isinstance(value, list):
            waiting += [(f"{path}[]", f"{path}[].", below) for below in value]
        else:
            path = path if path.isascii() else path.encode("utf-8", "replace").decode()
            found[path, _TYPES[type(value)]] += 1
    return found


def leaf_census(documents: DataFrame) -> DataFrame:
    """Per topic, leaf path and type: ``records`` that have it, ``leaves``, first and last arrival.

    ``documents`` has ``topic``, ``timestamp`` and ``document``, one row per record.  Documents
    that are not one complete JSON object are left out.  Of a repeated key the last value counts.
    """
    names = ["topic", "path", "type", "records", "leaves", "first", "last"]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple[str, str, str], list[int]] = {}

        def rows() -> pa.RecordBatch:
            columns = [*zip(*held), *zip(*held.values())]
            kinds = [pa.string()] * 3 + [pa.int64()] * 4
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

        for batch in batches:
            for topic, arrival, text in zip(*(column.to_pylist() for column in batch.columns)):
                document = json_object(text)
                for (path, kind), leaves in leaf_counts(document).items() if document is not None else ():
                    seen = held.setdefault((topic, path, kind), [0, 0, arrival, arrival])
                    seen[:] = seen[0] + 1, seen[1] + leaves, min(seen[2], arrival), max(seen[3], arrival)
                if len(held) > MAX_HELD_PATHS:
                    yield rows()
                    held.clear()
        if held:
            yield rows()

    read = documents.select("topic", F.unix_micros("timestamp").alias("arrival"), "document")
    partial = read.mapInArrow(count, "topic string, path string, type string, records bigint, leaves bigint, first bigint, last bigint")
    return partial.groupBy("topic", "path", "type").agg(
        F.sum("records").alias("records"),
        F.sum("leaves").alias("leaves"),
        F.timestamp_micros(F.min("first")).alias("first_seen"),
        F.timestamp_micros(F.max("last")).alias("last_seen"),
    )
