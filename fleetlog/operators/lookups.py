"""Time-range lookups as bucketed range joins.

A lookup asks for the rows of one entity in ``[start, end)``.  Joining on the
entity alone would pair every request with every row of a busy entity (a fifth
of the requests may name the busiest one).  Instead each request is expanded
into the UTC hours it covers and joined on ``(entity, hour)``; the exact range
test runs on the joined pairs.  A request pairs only with rows of the hours it
covers, so the work follows the size of the answer, and adaptive execution
splits any hour that is still too large.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlog.functions.times import SECONDS_PER_HOUR
from fleetlog.operators.joins import bounded_broadcast

HOUR = "__hour"
# Request-hours shipped to every task when broadcast; beyond it both sides shuffle.
MAX_BROADCAST_REQUEST_HOURS = 2_000_000


def hour_of(seconds: Column) -> Column:
    """Whole UTC hours since the epoch of an epoch-seconds value."""
    return F.floor(seconds / F.lit(SECONDS_PER_HOUR))


def expand_hours(requests: DataFrame, start_seconds: Column, end_seconds: Column) -> DataFrame:
    """One row per request and UTC hour touched by ``[start, end)``; empty ranges vanish."""
    first = hour_of(start_seconds)
    last = hour_of(end_seconds - F.lit(1))
    hours = F.when(start_seconds < end_seconds, F.sequence(first, last))
    return requests.withColumn(HOUR, F.explode(hours))


def in_requested_hours(
    rows: DataFrame,
    requests: DataFrame,
    keys: Sequence[str],
    row_seconds: Column,
    start_seconds: Column,
    end_seconds: Column,
) -> DataFrame:
    """The rows whose ``keys`` and UTC hour some request covers, each once.

    A cheap first filter for rows that are costly to prepare for :func:`range_join`.
    """
    hours = expand_hours(requests, start_seconds, end_seconds).select(*keys, HOUR).distinct()
    wanted = bounded_broadcast(hours, MAX_BROADCAST_REQUEST_HOURS)
    return rows.withColumn(HOUR, hour_of(row_seconds)).join(wanted, [*keys, HOUR], "left_semi").drop(HOUR)


def range_join(
    requests: DataFrame,
    rows: DataFrame,
    keys: Sequence[str],
    row_seconds: Column,
    start_seconds: Column,
    end_seconds: Column,
    exact: Column,
) -> DataFrame:
    """Pairs of ``requests`` and ``rows`` equal on ``keys`` with ``exact`` true.

    ``exact`` must imply ``start_seconds <= row_seconds < end_seconds``.
    The expanded requests are broadcast only when their row count is within
    a fixed bound (requests are few next to readings); otherwise the join
    shuffles both sides on ``(keys, hour)``.
    """
    left = bounded_broadcast(expand_hours(requests, start_seconds, end_seconds), MAX_BROADCAST_REQUEST_HOURS)
    right = rows.withColumn(HOUR, hour_of(row_seconds))
    return left.join(right, [*keys, HOUR]).where(exact).drop(HOUR)
