"""Winner-per-key operators: the whole newest row, and the top k rows.

``latest_by_key`` is an aggregation (``max_by`` over a struct), so Spark plans
a partial aggregate before the shuffle: each map task forwards at most one row
per key, which keeps a hot key (a device sending a third of all traffic) from
landing in one task.  ``rank_by_time`` is a ranking window with a row limit;
Spark inserts a partial ``WindowGroupLimit`` before the shuffle for the same
reason.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WINNER = "__winner"


def latest_by_key(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[Column],
    values: Sequence[str],
) -> DataFrame:
    """One row per ``key``: the ``values`` of the row with the greatest ``order``.

    ``order`` is compared left to right as a struct.  The winner is a whole row,
    never a mix of fields from different rows.
    """
    payload = F.struct(*[F.col(c) for c in values])
    ordering = F.struct(*order)
    return df.groupBy(*key).agg(F.max_by(payload, ordering).alias(WINNER)).select(
        *key, *[F.col(f"{WINNER}.{c}").alias(c) for c in values]
    )


def rank_by_time(df: DataFrame, key: Sequence[str], order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows per key in ``order`` (sort expressions), numbered from 1."""
    w = Window.partitionBy(*key).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)
