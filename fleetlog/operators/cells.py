"""Wide-column cells <-> keyed rows.

A cell is ``(row_key, family, qualifier) -> value``; an absent cell is a NULL
column.  Reading pivots the qualifiers of one family into columns with a
conditional aggregation per row key (one pass, no list of pivot values to
collect); writing unpivots the columns and drops NULL values.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

INFO_FAMILY = "info"

# Stored qualifier names of the device tables, in column order.
POSITION_QUALIFIERS = {
    "dTime": "d_time",
    "sTime": "s_time",
    "jingdu": "longitude",
    "weidu": "latitude",
}
PROFILE_QUALIFIERS = {
    **POSITION_QUALIFIERS,
    "dType": "device_type",
    "routeDevSysIdStr": "router_id",
    "roteType": "router_type",
    "softVersion": "soft_version",
    "hardwareVersion": "hardware_version",
    "deliveryMethod": "delivery_method",
    "version": "protocol_version",
}
# History cells: family ``data``, qualifiers for the stored attributes.
HISTORY_FAMILY = "data"
HISTORY_QUALIFIERS = {
    "data_json": "data_json_ts",
    "data_name": "dataName",
    "device_type": "deviceType",
    "device_id": "deviceID",
}


def cells_to_rows(
    cells: DataFrame,
    qualifiers: Mapping[str, str],
    family: str = INFO_FAMILY,
    group: tuple[str, ...] = ("table_name", "row_key"),
) -> DataFrame:
    """One row per ``group`` with one text column per qualifier.

    Each cell holds one value per ``(table, row, family, qualifier)``, so the
    conditional ``max`` simply picks it.
    """
    scoped = cells.where(F.col("family") == family)
    aggs = [F.max(F.when(F.col("qualifier") == q, F.col("value"))).alias(c) for q, c in qualifiers.items()]
    return scoped.groupBy(*group).agg(*aggs)


def dated_cells_to_rows(cells: DataFrame, qualifiers: Mapping[str, str], family: str = INFO_FAMILY) -> DataFrame:
    """One row per row key with a struct ``cell_<column>`` of ``value`` and ``cell_time`` per qualifier."""
    cell = F.struct("value", "cell_time")
    aggs = [F.max(F.when(F.col("qualifier") == q, cell)).alias(f"cell_{c}") for q, c in qualifiers.items()]
    return cells.where(F.col("family") == family).groupBy("row_key").agg(*aggs)


def rows_to_cells(df: DataFrame, key: str, columns: Mapping[str, str], family: str) -> DataFrame:
    """Unpivot ``columns`` (column -> qualifier) into non-NULL text cells."""
    staged = df.select(
        F.col(key).alias("row_key"),
        *[F.col(c).cast("string").alias(q) for c, q in columns.items()],
    )
    long = staged.unpivot("row_key", list(columns.values()), "qualifier", "value")
    return long.where(F.col("value").isNotNull()).select(
        "row_key", F.lit(family).alias("family"), "qualifier", "value"
    )
