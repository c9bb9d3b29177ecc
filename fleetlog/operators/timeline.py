"""Neighbours in time: what a key's nearest earlier or later row said.

The usual window over all rows of a key puts a device that sends a third of all records into
one task.  Here a window spans one key and one stretch of time, and what reaches into a
stretch from outside is taken from a summary with one row per key and stretch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlog.session import checkpoint_root

#: Length of a stretch.  One task holds a key's rows of one stretch, and its summary.
STRETCH_SECONDS = 3600


def with_neighbour(
    rows: DataFrame,
    key: str,
    order: Sequence[str],
    value: Column,
    name: str,
    later: bool = False,
    stretch_seconds: int = STRETCH_SECONDS,
) -> DataFrame:
    """Add ``name``: the ``value`` of the nearest earlier row of the same ``key`` that has one.

    ``order`` names the columns that order a key's rows, a timestamp first; with ``later`` the
    nearest later row counts.  Rows whose ``value`` is NULL are passed over.  ``name`` is NULL
    where no such row exists.  Rows of a NULL key or time are one group each, so leave them out.
    """
    checkpoint_root(rows.sparkSession)
    stretch = F.floor(F.unix_seconds(order[0]) / F.lit(stretch_seconds))
    # Read by the window and by the summary.
    rows = rows.select("*", stretch.alias("__stretch"), value.alias("__value")).checkpoint()

    def before(*partition: str, by: Sequence[str]) -> Window:
        sort = [F.desc(c) if later else F.asc(c) for c in by]
        return Window.partitionBy(*partition).orderBy(*sort).rowsBetween(Window.unboundedPreceding, -1)

    nearest = F.min_by if later else F.max_by
    place = F.when(F.col("__value").isNotNull(), F.struct(*order))
    summary = rows.groupBy(key, "__stretch").agg(nearest("__value", place).alias("__value"))
    outside = F.last("__value", ignorenulls=True).over(before(key, by=["__stretch"]))
    summary = summary.select(key, "__stretch", outside.alias("__outside"))
    inside = F.last("__value", ignorenulls=True).over(before(key, "__stretch", by=order))
    found = rows.select("*", inside.alias("__inside")).join(summary, [key, "__stretch"])
    columns = [c for c in rows.columns if c not in ("__stretch", "__value")]
    return found.select(*columns, F.coalesce("__inside", "__outside").alias(name))
