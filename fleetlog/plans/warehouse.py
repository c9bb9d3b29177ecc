"""The day-partitioned readings table of the warehouse: reports over it, and its load.

Every comparison is on the text as stored: exact, case-sensitive, untrimmed.
The slice's time window is a string comparison open at both ends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlog.functions.times import parse_utc_time, utc_text
from fleetlog.operators.envelopes import HISTORY_VALUES, IDENTITY, accepted_readings
from fleetlog.operators.history import reduce_history
from fleetlog.operators.latest import latest_by_key
from fleetlog.operators.logs import ARRIVAL_COLUMNS, arrival_order
from fleetlog.session import new_work_dir
from fleetlog.sinks.files import is_complete
from fleetlog.sinks.tables import publish_staged, read_stored, stage_once, upsert_partitions
from fleetlog.sources.tables import WAREHOUSE_COLUMNS, WAREHOUSE_SCHEMA, envelope_log, warehouse_readings


def scan_warehouse_day(readings: DataFrame, year: str, month: str, day: str) -> DataFrame:
    """All rows of one day partition; the parts are zero-padded text (``'03'``)."""
    return readings.where((F.col("year") == year) & (F.col("month") == month) & (F.col("day") == day))


def slice_day(readings: DataFrame, dtype: str, year: str, month: str, day: str, dataname: str, after: str, before: str) -> DataFrame:
    """One day of readings for one device type and name, ``after < devicetime < before``.

    On a table partitioned by ``year/month/day`` the day predicate prunes
    partitions; the rest are pushed into the scan.
    """
    return scan_warehouse_day(readings, year, month, day).where(
        (F.col("dtype") == dtype)
        & (F.col("dataname") == dataname)
        & (F.col("devicetime") > after)
        & (F.col("devicetime") < before)
    )


# The slice the warehouse users ask for: device type, day, reading name, window.
SLICE = ("1031", "2026", "03", "15", "cabin_temp", "2026-03-15 13:50:00", "2026-03-15 15:50:00")


def warehouse_slice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings of type 1031, 'cabin_temp', on 2026-03-15 between 13:50 and 15:50 (open)."""
    return slice_day(warehouse_readings(spark, tables_dir), *SLICE).select(*WAREHOUSE_COLUMNS)


def warehouse_day_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, devices and unparsable device times per day partition, type and name."""
    w = warehouse_readings(spark, tables_dir)
    keys = ["year", "month", "day", "dtype", "dataname"]
    return w.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("devicesysid").alias("devices"),
        F.count(F.when(parse_utc_time(F.col("devicetime")).isNull(), 1)).alias("bad_time"),
    )


def warehouse_duplicate_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows stored two or more times (all nine columns equal, NULL equal to NULL)."""
    w = warehouse_readings(spark, tables_dir)
    return w.groupBy(*WAREHOUSE_COLUMNS).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)


# ---------------------------------------------------------------- the load

PARTITION_COLUMNS = ["year", "month", "day"]
# A loaded row also holds the reading it came from, since different readings may give equal rows.
LOADED_SCHEMA = T.StructType(
    [
        *WAREHOUSE_SCHEMA.fields[:-3],
        T.StructField("business_sys_id", T.StringType()),
        T.StructField("instruction_type", T.StringType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("data_code", T.StringType()),
        T.StructField("arrival_ts", T.TimestampType()),
        T.StructField("arrival_partition", T.IntegerType()),
        T.StructField("arrival_offset", T.LongType()),
        T.StructField("arrival_topic", T.StringType()),
        *WAREHOUSE_SCHEMA.fields[-3:],
    ]
)
# The leaves of a reading's data object that its other columns lack.
BODY_SCHEMA = "content STRUCT<msg: STRUCT<value: STRING, serviceTime: STRING>>"


def to_warehouse_rows(history: DataFrame) -> DataFrame:
    """History rows with arrival columns in the warehouse layout, filed under their service day.

    A reading without a valid service time is filed under its arrival.
    """
    body = F.from_json("data_json", BODY_SCHEMA, {"allowSingleQuotes": "false"}).getField("content").getField("msg")
    rows = history.withColumn("__body", body)
    served = utc_text(F.coalesce(parse_utc_time(F.col("__body.serviceTime")), F.col("arrival_ts")))
    rows = rows.select(
        F.col("device_id").alias("devicesysid"),
        F.col("device_type").alias("dtype"),
        F.col("data_name").alias("dataname"),
        F.col("__body.value").alias("datavalue"),
        utc_text(F.col("event_time")).alias("devicetime"),
        served.alias("servicetime"),
        *IDENTITY,
        *ARRIVAL_COLUMNS,
    )
    parts = {"year": (1, 4), "month": (6, 2), "day": (9, 2)}
    return rows.select("*", *[F.substring("servicetime", *place).alias(name) for name, place in parts.items()])


def load_warehouse(spark: SparkSession, log: DataFrame, root: str) -> None:
    """Load a log's readings into the warehouse table under ``root``, each reading once.

    A newer record of a loaded reading takes its place, on whatever day either is filed.  Loading
    records again changes nothing.
    """
    table, staging = f"{root}/table", f"{root}/staging"
    publish_staged(spark, table, LOADED_SCHEMA, PARTITION_COLUMNS, staging)
    readings = accepted_readings(log).select(*IDENTITY, *HISTORY_VALUES, *ARRIVAL_COLUMNS)
    # Read three times: for its days, for the days of what it replaces, and by the merge.
    rows = stage_once(to_warehouse_rows(reduce_history(readings)), new_work_dir(spark, "warehouse-load"))
    touched = rows.select(*PARTITION_COLUMNS)
    if is_complete(spark, table):
        first, last = rows.agg(F.min("event_time"), F.max("event_time")).first()
        stored = read_stored(spark, table, LOADED_SCHEMA).where(F.col("event_time").between(first, last))
        touched = touched.unionByName(stored.join(rows.select(*IDENTITY), IDENTITY, "left_semi").select(*PARTITION_COLUMNS))

    def combine(existing: DataFrame | None) -> DataFrame:
        if existing is None:
            return rows
        values = [name for name in LOADED_SCHEMA.fieldNames() if name not in IDENTITY]
        return latest_by_key(existing.unionByName(rows), IDENTITY, arrival_order(), values)

    upsert_partitions(
        spark, table, LOADED_SCHEMA, PARTITION_COLUMNS, touched, combine, staging, ["dtype", "event_time"], rows_move=True
    )


def read_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """The warehouse table that :func:`load_warehouse` keeps, in its nine text columns."""
    return read_stored(spark, f"{root}/table", LOADED_SCHEMA).select(*WAREHOUSE_COLUMNS)


def warehouse_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the history topic's readings into the day-partitioned warehouse table; return the table."""
    root = new_work_dir(spark, "warehouse")
    load_warehouse(spark, envelope_log(spark, tables_dir), root)
    return read_warehouse(spark, root)
