"""The history table: one row per reading identity, newest arrival wins.

A reading's identity is ``(business_sys_id, instruction_type, event_time,
data_code)``; the device id is not part of it, so two devices reporting under
one identity overwrite each other, as in the key-ordered store the table
mirrors.  Copies and resends carry the same arrival order or a later one, so
replaying records never changes the table.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlog.functions.times import utc_date, utc_literal
from fleetlog.operators.envelopes import HISTORY_COLUMNS, HISTORY_VALUES, IDENTITY, accepted_readings, history_attributes
from fleetlog.operators.latest import latest_by_key
from fleetlog.operators.logs import ARRIVAL_COLUMNS, arrival_order

def reduce_history(readings: DataFrame, values: Sequence[str] = HISTORY_VALUES) -> DataFrame:
    """Keep the newest-arriving row per identity among history-shaped rows.

    ``readings`` has the identity, ``values`` and arrival columns; the result
    adds ``row_key`` and ``event_date``, which depend on the identity alone
    and are therefore computed once per output row, after the shuffle.
    """
    winners = latest_by_key(readings, IDENTITY, arrival_order(), [*values, *ARRIVAL_COLUMNS])
    return history_attributes(winners).select(*IDENTITY, "row_key", *values, "event_date", *ARRIVAL_COLUMNS)


def history_from_log(
    log: DataFrame,
    values: Sequence[str] = HISTORY_VALUES,
    wanted: Callable[[DataFrame], DataFrame] = lambda readings: readings,
) -> DataFrame:
    """The stored history table (with arrival columns) computed from a log.

    ``values`` narrows the attributes carried through the shuffle to those a
    report needs (the winner of each identity is the same either way); the
    data object text is the bulk of a reading.  ``wanted`` may drop readings before
    that shuffle; it must decide by the identity alone.
    """
    readings = accepted_readings(log).select(*IDENTITY, *values, *ARRIVAL_COLUMNS)
    return reduce_history(wanted(readings), values)


def history_view(history: DataFrame) -> DataFrame:
    """The public history columns of a stored history table."""
    return history.select(*HISTORY_COLUMNS)


def in_time_range(history: DataFrame, start, end) -> DataFrame:
    """Rows with ``start <= event_time < end`` (UTC text), with the matching date predicate.

    A timestamp predicate alone cannot prune date partitions, so the same range
    is also stated on ``event_date``; both are pushed into a Parquet scan.
    """
    start_c, end_c = utc_literal(start), utc_literal(end)
    return history.where(
        (F.col("event_date") >= utc_date(start_c))
        & (F.col("event_date") <= utc_date(end_c))
        & (F.col("event_time") >= start_c)
        & (F.col("event_time") < end_c)
    )


def history_range(history: DataFrame, business_sys_id: str, instruction_type: str, start: str, end: str) -> DataFrame:
    """Readings of one entity with ``start <= event_time < end`` (UTC text bounds).

    Equality on the entity and the date-and-time range are all pushed into a
    scan of a stored table; the date predicate prunes partitions.
    """
    scoped = history.where((F.col("business_sys_id") == business_sys_id) & (F.col("instruction_type") == instruction_type))
    return in_time_range(scoped, start, end)


def reading_names(history: DataFrame) -> DataFrame:
    """Range results reduced to their row key and reading name."""
    return history.select("row_key", "data_name")
