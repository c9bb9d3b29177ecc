"""Read JSON leaves at any depth as text with one declared-schema parse."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _schema_for(paths: list[list[str]]) -> T.StructType:
    tree: dict = {}
    for parts in paths:
        node = tree
        for name in parts[:-1]:
            child = node.setdefault(name, {})
            if not isinstance(child, dict):
                raise ValueError(f"path {'.'.join(parts)} passes through a leaf")
            node = child
        node.setdefault(parts[-1], None)

    def build(node: dict) -> T.StructType:
        return T.StructType(
            [T.StructField(k, T.StringType() if v is None else build(v)) for k, v in node.items()]
        )

    return build(tree)


def json_leaves(text: Column, paths: Mapping[str, str]) -> list[Column]:
    """Columns for ``{name: "a.b.c"}`` paths, each leaf as text (objects as JSON text).

    All paths share one parse of ``text``; an absent leaf or parent is NULL.
    """
    split = {name: path.split(".") for name, path in paths.items()}
    parsed = F.from_json(text, _schema_for(list(split.values())))
    out = []
    for name, parts in split.items():
        col = parsed
        for part in parts:
            col = col.getField(part)
        out.append(col.alias(name))
    return out
