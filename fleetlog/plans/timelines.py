"""Readings and devices over time: where, under which profile, and since when.

These reports match records by the time they speak of, not by their arrival, so late records
take their place and resent ones change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlog.functions.fields import to_double
from fleetlog.functions.times import SECONDS_PER_HOUR, parse_utc_time, utc_date
from fleetlog.operators.cells import PROFILE_QUALIFIERS, dated_cells_to_rows
from fleetlog.operators.envelopes import IDENTITY, parse_envelopes
from fleetlog.operators.history import history_from_log
from fleetlog.operators.joins import bounded_broadcast
from fleetlog.operators.latest import latest_by_key
from fleetlog.operators.logs import ARRIVAL_COLUMNS, arrival_order
from fleetlog.operators.records import PROFILE_EXTRA, position_candidates, profile_candidates
from fleetlog.operators.state import PROFILE_TABLE
from fleetlog.operators.timeline import with_neighbour
from fleetlog.session import checkpoint_root
from fleetlog.sources.tables import envelope_log, record_log, state_cells

FIX = ["fix_time", "longitude", "latitude"]


def locate(readings: DataFrame, fixes: DataFrame) -> DataFrame:
    """Add to each reading its device's last known position at ``event_time``.

    ``readings`` has ``device_id`` and ``event_time``; ``fixes`` has ``device_id``,
    ``device_time``, ``longitude``, ``latitude`` and the arrival columns.  A fix at the very time
    counts, and of several the last to arrive.  A reading without a device or an earlier fix
    keeps its row with NULLs.
    """
    fix = F.struct(F.col("device_time").alias("fix_time"), "longitude", "latitude")
    events = readings.where("device_id IS NOT NULL").select(
        "device_id", F.col("event_time").alias("time"), F.lit(True).alias("is_reading"), F.struct("*").alias("reading")
    )
    events = events.unionByName(
        fixes.select("device_id", F.col("device_time").alias("time"), F.lit(False).alias("is_reading"), fix.alias("fix"), *ARRIVAL_COLUMNS),
        allowMissingColumns=True,
    )
    found = with_neighbour(events, "device_id", ["time", "is_reading", *ARRIVAL_COLUMNS], F.col("fix"), "last_fix")
    found = found.where("is_reading").select("reading.*", *[F.col(f"last_fix.{c}").alias(c) for c in FIX])
    return found.unionByName(readings.where("device_id IS NULL"), allowMissingColumns=True)


def readings_with_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every history reading with the last known position of its device at the reading's time."""
    readings = history_from_log(envelope_log(spark, tables_dir), ["device_id"]).select(*IDENTITY, "device_id")
    fixes = position_candidates(record_log(spark, tables_dir)).where("longitude IS NOT NULL AND latitude IS NOT NULL")
    return locate(readings, fixes)


def periods(records: DataFrame, attributes: list[str]) -> DataFrame:
    """From when to when each device had the same ``attributes``.

    ``records`` has ``device_id``, ``device_time``, the attributes and the arrival columns.  Of
    records of one time the last to arrive counts.  A period ends where the next one starts;
    the last one has no end.  Attributes that come back open a new period.
    """
    records = latest_by_key(records, ["device_id", "device_time"], arrival_order(), attributes)
    known = F.struct(*attributes)
    changes = with_neighbour(records, "device_id", ["device_time"], known, "before")
    changes = changes.where(F.col("before").isNull() | ~known.eqNullSafe(F.col("before"))).drop("before")
    changes = with_neighbour(changes, "device_id", ["device_time"], F.col("device_time"), "valid_to", later=True)
    return changes.select("device_id", F.col("device_time").alias("valid_from"), "valid_to", *attributes)


def profile_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which firmware, router and protocol each device had, and from when to when."""
    return periods(profile_candidates(record_log(spark, tables_dir)), PROFILE_EXTRA)


def with_stored_profile(readings: DataFrame, cells: DataFrame) -> DataFrame:
    """Add to each reading its device's stored profile as it was when the reading arrived.

    ``readings`` has ``device_id`` and ``arrival_ts``.  A cell written later counts as absent.
    """
    profiles = dated_cells_to_rows(cells.where(F.col("table_name") == PROFILE_TABLE), PROFILE_QUALIFIERS)
    profiles = profiles.withColumnsRenamed({"row_key": "__device"})
    joined = readings.join(bounded_broadcast(profiles), F.col("device_id") == F.col("__device"), "left")

    def cell(name: str) -> F.Column:
        return F.when(F.col(f"cell_{name}.cell_time") <= F.col("arrival_ts"), F.col(f"cell_{name}.value"))

    return joined.select(
        *readings.columns,
        parse_utc_time(cell("d_time")).alias("profile_device_time"),
        parse_utc_time(cell("s_time")).alias("profile_service_time"),
        to_double(cell("longitude")).alias("longitude"),
        to_double(cell("latitude")).alias("latitude"),
        cell("device_type").alias("profile_device_type"),
        *[cell(c).alias(c) for c in PROFILE_EXTRA if c != "device_type"],
    )


def state_cells_history_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every history reading with the profile stored for its device when the reading was ingested."""
    readings = history_from_log(envelope_log(spark, tables_dir), ["device_id"]).select(*IDENTITY, "device_id", "arrival_ts")
    return with_stored_profile(readings, state_cells(spark, tables_dir)).drop("arrival_ts")


EARTH_RADIUS_KM = 6371.0


def great_circle_km(longitude: F.Column, latitude: F.Column, other_longitude: F.Column, other_latitude: F.Column) -> F.Column:
    """Distance in km between two places in degrees, on a sphere (haversine)."""
    half_lat = F.sin(F.radians(latitude - other_latitude) / 2)
    half_lon = F.sin(F.radians(longitude - other_longitude) / 2)
    part = half_lat * half_lat + F.cos(F.radians(latitude)) * F.cos(F.radians(other_latitude)) * half_lon * half_lon
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(F.when(part > 1, F.lit(1.0)).otherwise(part)))


def device_daily_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many fixes each device sent per UTC day, and how far it travelled between them.

    The way between two fixes belongs to the day of the later one.
    """
    fixes = position_candidates(record_log(spark, tables_dir))
    fixes = fixes.where(F.col("longitude").between(-180, 180) & F.col("latitude").between(-90, 90))
    fixes = latest_by_key(fixes, ["device_id", "device_time"], arrival_order(), ["longitude", "latitude"])
    steps = with_neighbour(fixes, "device_id", ["device_time"], F.struct("longitude", "latitude"), "last")
    km = great_circle_km(F.col("longitude"), F.col("latitude"), F.col("last.longitude"), F.col("last.latitude"))
    return steps.groupBy("device_id", utc_date(F.col("device_time")).alias("day")).agg(
        F.count(F.lit(1)).alias("fixes"), F.coalesce(F.sum(km), F.lit(0.0)).alias("km")
    )


OUTAGE_HOURS = 24


def outages(sightings: DataFrame, hours: float = OUTAGE_HOURS) -> DataFrame:
    """When devices were silent for more than ``hours``; ``sightings`` has ``device_id`` and ``seen``.

    A silence that lasts until the newest sighting of any device is open: it has no end yet.
    """
    checkpoint_root(sightings.sparkSession)
    steps = with_neighbour(sightings.distinct(), "device_id", ["seen"], F.col("seen"), "next", later=True).checkpoint()
    newest = steps.select(F.max("seen")).scalar()
    silent = (F.unix_micros(F.coalesce("next", newest)) - F.unix_micros("seen")) / F.lit(1e6 * SECONDS_PER_HOUR)
    found = steps.select("device_id", F.col("seen").alias("silent_from"), F.col("next").alias("silent_to"), silent.alias("hours"))
    return found.where(F.col("hours") > hours)


def device_outages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each device was silent on both topics for more than a day, and for how long."""
    messages = parse_envelopes(envelope_log(spark, tables_dir)).where("parsed AND device_id != ''")
    records = position_candidates(record_log(spark, tables_dir))
    seen = ["device_id", F.col("timestamp").alias("seen")]
    return outages(messages.select(*seen).unionByName(records.select(*seen)))
