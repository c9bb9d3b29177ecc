"""What was last reported: by every device now, and by a business system at a given moment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlog.functions.times import utc_date
from fleetlog.operators.envelopes import IDENTITY, accepted_readings
from fleetlog.operators.history import reduce_history
from fleetlog.operators.joins import bounded_broadcast
from fleetlog.operators.latest import latest_by_key
from fleetlog.operators.logs import ARRIVAL_COLUMNS, arrival_order, with_computed
from fleetlog.operators.records import position_candidates, profile_candidates
from fleetlog.operators.state import merge_positions, merge_profiles, stored_positions, stored_profiles
from fleetlog.operators.timeline import with_neighbour
from fleetlog.plans.history import read_history, run_history_ingest
from fleetlog.plans.lookups import ENTITY, parsed_requests
from fleetlog.session import checkpoint_root, new_work_dir
from fleetlog.sources.tables import envelope_log, offset_ledger, range_requests, record_log, state_cells

MEASURED = ["value", "unit"]
MEASURED_SCHEMA = "content STRUCT<msg: STRUCT<value: STRING, unit: STRING>>"


def with_measurement(readings: DataFrame) -> DataFrame:
    """Add ``value`` and ``unit`` as sent in each reading's data object, NULL where absent."""
    body = F.from_json("data_json", MEASURED_SCHEMA, {"allowSingleQuotes": "false"}).getField("content").getField("msg")
    readings = with_computed(readings.drop(*MEASURED), __body=body)
    return readings.select("*", *[F.col(f"__body.{name}").alias(name) for name in MEASURED]).drop("__body")


# ---------------------------------------------------------------- devices now


def current_readings(log: DataFrame, positions: DataFrame, profiles: DataFrame) -> DataFrame:
    """The newest reading of every device and data code, with the device's place and profile.

    ``positions`` and ``profiles`` have one row per device.  Of readings of one time the last to
    arrive counts.  A newer reading without a value still replaces an older one.
    """
    values = ["device_id", *MEASURED]
    readings = with_measurement(accepted_readings(log)).select(*IDENTITY, *values, *ARRIVAL_COLUMNS)
    history = reduce_history(readings, values).where("device_id != ''")
    newest = latest_by_key(history, ["device_id", "data_code"], [F.col("event_time"), *arrival_order()], ["event_time", *MEASURED])
    found = newest.join(positions.select("device_id", "longitude", "latitude"), "device_id", "left")
    return found.join(profiles.select("device_id", "router_id", "soft_version"), "device_id", "left")


def device_current_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every device reports now, where it is, and which router and firmware it uses."""
    records, cells = record_log(spark, tables_dir), state_cells(spark, tables_dir)
    positions = merge_positions(position_candidates(records), stored_positions(cells))
    profiles = merge_profiles(profile_candidates(records), stored_profiles(cells))
    return current_readings(envelope_log(spark, tables_dir), positions, profiles)


# ---------------------------------------------------------------- business systems at a moment

# Business systems named in the scan's own filter; of more, only the join filters.
MAX_PUSHED_SYSTEMS = 10_000


def of_entities(history: DataFrame, entities: DataFrame) -> DataFrame:
    """The history rows of ``entities``.

    The scan of a stored table gets the business systems as a filter, so it skips row groups
    that hold none of them.
    """
    systems = [row[0] for row in entities.select("business_sys_id").distinct().limit(MAX_PUSHED_SYSTEMS + 1).collect()]
    if len(systems) <= MAX_PUSHED_SYSTEMS:
        history = history.where(F.col("business_sys_id").isin(systems))
    return history.join(bounded_broadcast(entities), ENTITY, "left_semi")


def last_reported(history: DataFrame, moments: DataFrame) -> DataFrame:
    """What each business system had last reported per data code at each of its ``moments``.

    ``history`` is a history table, ``moments`` has the entity columns and ``moment``.  A reading at
    the moment itself counts, however old ones do too.  Each reading is matched with the next
    moment alone, and the newest per moment are then carried on to later ones, so many requests
    for a busy system don't read its history many times.
    """
    spark = history.sparkSession
    checkpoint_root(spark)
    moments = moments.distinct().checkpoint()
    until = moments.select(F.max("moment")).scalar()
    past = history.where((F.col("event_date") <= utc_date(until)) & (F.col("event_time") <= until))
    values = ["event_time", "row_key", "device_id", *MEASURED]
    past = with_measurement(of_entities(past, moments.select(*ENTITY).distinct())).select(*ENTITY, "data_code", *values)

    entity = F.struct(*ENTITY).alias("entity")
    events = past.select(entity, F.col("event_time").alias("time"), F.lit(False).alias("is_moment"), F.struct("data_code", *values).alias("reading"))
    asked = moments.select(entity, F.col("moment").alias("time"), F.lit(True).alias("is_moment"))
    events = events.unionByName(asked, allowMissingColumns=True)
    next_moment = F.when(F.col("is_moment"), F.col("time"))
    events = with_neighbour(events, "entity", ["time", "is_moment"], next_moment, "moment", later=True)
    events = events.where("NOT is_moment AND moment IS NOT NULL").select("entity.*", "moment", "reading.*")
    newest = latest_by_key(events, [*ENTITY, "data_code", "moment"], [F.col("event_time")], values).checkpoint()

    # One row per moment and data code known by then, which is the size of the answer.
    known = newest.groupBy(*ENTITY, "data_code").agg(F.min("moment").alias("since"))
    known = known.join(moments, ENTITY).where("moment >= since").drop("since")
    known = known.join(newest.select(*ENTITY, "data_code", "moment", F.struct(*values).alias("new")), [*ENTITY, "data_code", "moment"], "left")
    so_far = Window.partitionBy(*ENTITY, "data_code").orderBy("moment").rowsBetween(Window.unboundedPreceding, 0)
    last = F.last("new", ignorenulls=True).over(so_far)
    return known.withColumn("last", last).select(*ENTITY, "moment", "data_code", "last.*")


def starting_values(history: DataFrame, requests: DataFrame) -> DataFrame:
    """What each request's business system had last reported when the requested range begins."""
    asked = parsed_requests(requests).where("start IS NOT NULL").select("request_id", *ENTITY, F.col("start").alias("moment"))
    found = last_reported(history, asked.select(*ENTITY, "moment"))
    return asked.join(found, [*ENTITY, "moment"]).select("request_id", "data_code", "event_time", "row_key", "device_id", *MEASURED)


def readings_at_range_start(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The starting values of every requested range, from the stored history table."""
    log, ledger = envelope_log(spark, tables_dir), offset_ledger(spark, tables_dir)
    tables = run_history_ingest(spark, log, ledger, new_work_dir(spark, "range-starts"))
    return starting_values(read_history(spark, tables.history), range_requests(spark, tables_dir))
