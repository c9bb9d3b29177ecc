"""Device state: stored rows from cells, and the newest-row merge.

The winner per device is the candidate with the greatest device time; ties go
to the greatest arrival ``(timestamp, partition, offset)``, and any log row
beats the stored row.  A stored row whose device time does not parse ranks
below everything.  The whole winning row is kept, NULL coordinates included.

Merged tables keep ``from_log`` and the arrival columns with each row, so a
later merge (the next micro-batch, or the next day of a fold) decides ties
exactly as one pass over all records would.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlog.functions.fields import to_double
from fleetlog.functions.times import parse_utc_time
from fleetlog.operators.cells import POSITION_QUALIFIERS, PROFILE_QUALIFIERS, cells_to_rows
from fleetlog.operators.latest import latest_by_key
from fleetlog.operators.logs import ARRIVAL_COLUMNS
from fleetlog.operators.records import POSITION_VALUES, PROFILE_EXTRA, PROFILE_VALUES

POSITION_TABLE = "device_position"
PROFILE_TABLE = "device_profile"
TRACKING = ["from_log", *ARRIVAL_COLUMNS]


def _typed_state(rows: DataFrame, extra: Sequence[str]) -> DataFrame:
    return rows.select(
        F.col("row_key").alias("device_id"),
        parse_utc_time(F.col("d_time")).alias("device_time"),
        parse_utc_time(F.col("s_time")).alias("service_time"),
        to_double(F.col("longitude")).alias("longitude"),
        to_double(F.col("latitude")).alias("latitude"),
        *[F.col(c) for c in extra],
        F.lit(False).alias("from_log"),
        *[F.lit(None).cast(t).alias(c) for c, t in zip(ARRIVAL_COLUMNS, ["timestamp", "int", "bigint", "string"])],
    )


def stored_positions(cells: DataFrame) -> DataFrame:
    """Stored device positions read from ``device_position`` cells, typed."""
    rows = cells_to_rows(cells.where(F.col("table_name") == POSITION_TABLE), POSITION_QUALIFIERS)
    return _typed_state(rows, [])


def stored_profiles(cells: DataFrame) -> DataFrame:
    """Stored device profiles read from ``device_profile`` cells, typed."""
    rows = cells_to_rows(cells.where(F.col("table_name") == PROFILE_TABLE), PROFILE_QUALIFIERS)
    return _typed_state(rows, PROFILE_EXTRA)


def state_order() -> list:
    """Ordering of candidates for a device, most significant first.

    A parsable device time beats none, a later time beats an earlier one,
    a log row beats the stored row, and then the later arrival wins.
    """
    return [
        F.col("device_time").isNotNull(),
        F.col("device_time"),
        F.col("from_log"),
        *[F.col(c) for c in ARRIVAL_COLUMNS],
    ]


def merge_latest(rows: DataFrame, values: Sequence[str]) -> DataFrame:
    """Newest row per device among stored rows and log candidates (with tracking columns)."""
    return latest_by_key(rows, ["device_id"], state_order(), [*values, *TRACKING])


def log_candidates(candidates: DataFrame, values: Sequence[str]) -> DataFrame:
    """Accepted log records shaped as state rows."""
    return candidates.select("device_id", *values, F.lit(True).alias("from_log"), *ARRIVAL_COLUMNS)


def merge_positions(candidates: DataFrame, stored: DataFrame | None) -> DataFrame:
    """Position state after applying ``candidates`` to ``stored`` (either may be empty)."""
    rows = log_candidates(candidates, POSITION_VALUES)
    if stored is not None:
        rows = rows.unionByName(stored.select("device_id", *POSITION_VALUES, *TRACKING))
    return merge_latest(rows, POSITION_VALUES)


def merge_profiles(candidates: DataFrame, stored: DataFrame | None) -> DataFrame:
    """Profile state after applying ``candidates`` to ``stored``."""
    rows = log_candidates(candidates, PROFILE_VALUES)
    if stored is not None:
        rows = rows.unionByName(stored.select("device_id", *PROFILE_VALUES, *TRACKING))
    return merge_latest(rows, PROFILE_VALUES)
