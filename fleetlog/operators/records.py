"""Collection-topic records: split, validate and project positions and profiles.

Rejection reasons, first that applies:

* ``short_record`` fewer than 14 fields (extra trailing fields are ignored);
* ``bad_json``     (profiles only) the payload in field 6 is not a JSON object;
* ``missing_key``  the device id in field 13 is empty;
* ``bad_time``     the device time in field 7 is not a strict time.

A pipe inside a plain payload shifts every later field; the device-time check
is what catches it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlog.functions.envelope import PAYLOAD_FIELDS, is_json_object, parse_payload
from fleetlog.functions.fields import REQUIRED_FIELDS, field, is_device_msg, split_fields, to_double
from fleetlog.functions.times import parse_utc_time
from fleetlog.operators.logs import with_arrival, with_computed

POSITION_VALUES = ["device_time", "service_time", "longitude", "latitude"]
POSITION_COLUMNS = ["device_id", *POSITION_VALUES]
PROFILE_EXTRA = [
    "device_type",
    "router_id",
    "router_type",
    "soft_version",
    "hardware_version",
    "delivery_method",
    "protocol_version",
]
PROFILE_VALUES = [*POSITION_VALUES, *PROFILE_EXTRA]
PROFILE_COLUMNS = ["device_id", *PROFILE_VALUES]


def _with_position_fields(df: DataFrame) -> DataFrame:
    staged = with_computed(df, __parts=split_fields(F.col("value")))
    parts = F.col("__parts")
    return with_computed(
        staged,
        field_count=F.when(F.col("value").isNotNull(), F.size(parts)),
        device_id=field(parts, "device_id"),
        device_time=parse_utc_time(field(parts, "device_time")),
        service_time=parse_utc_time(field(parts, "service_time")),
        longitude=to_double(field(parts, "longitude")),
        latitude=to_double(field(parts, "latitude")),
    )


def filter_data_code(log: DataFrame, data_code: str = "deviceMsg") -> DataFrame:
    """Records whose field 5 equals ``data_code`` ignoring case (no trimming)."""
    code = F.get(split_fields(F.col("value")), 5)
    return log.where(F.coalesce(F.lower(code) == F.lit(data_code.lower()), F.lit(False)))


def _short(df_count) -> F.Column:
    return df_count.isNull() | (df_count < REQUIRED_FIELDS)


def classify_positions(log: DataFrame) -> DataFrame:
    """Every record with position columns, ``status`` (kept/rejected) and ``reason``."""
    df = _with_position_fields(log)
    reason = (
        F.when(_short(F.col("field_count")), F.lit("short_record"))
        .when(F.col("device_id") == F.lit(""), F.lit("missing_key"))
        .when(F.col("device_time").isNull(), F.lit("bad_time"))
    )
    return (
        with_computed(df, reason=reason)
        .withColumn("status", F.when(F.col("reason").isNull(), F.lit("kept")).otherwise(F.lit("rejected")))
        .drop("__parts")
    )


def classify_profiles(log: DataFrame) -> DataFrame:
    """Device-message records with profile columns, ``status`` and ``reason``.

    Records whose field 5 is not ``deviceMsg`` (ignoring case, no trimming) get
    status ``dropped``.
    """
    parts = F.col("__parts")
    df = _with_position_fields(log)
    df = with_computed(
        df,
        __payload=parse_payload(field(parts, "payload")),
        __msg=is_device_msg(parts),
        __payload_text=field(parts, "payload"),
    )
    pay = F.col("__payload")
    pay_ok = is_json_object(pay, F.col("__payload_text"))
    df = df.select(
        "*",
        field(parts, "device_type").alias("device_type"),
        field(parts, "router_id").alias("router_id"),
        field(parts, "router_type").alias("router_type"),
        *[F.when(pay_ok, pay.getField(src)).alias(dst) for src, dst in PAYLOAD_FIELDS.items()],
    )
    msg = F.col("__msg")
    reason = (
        F.when(~msg, F.lit(None))
        .when(_short(F.col("field_count")), F.lit("short_record"))
        .when(~pay_ok, F.lit("bad_json"))
        .when(F.col("device_id") == F.lit(""), F.lit("missing_key"))
        .when(F.col("device_time").isNull(), F.lit("bad_time"))
    )
    staged = with_computed(df, reason=reason)
    status = F.when(F.col("reason").isNotNull(), F.lit("rejected")).when(msg, F.lit("kept")).otherwise(F.lit("dropped"))
    return staged.withColumn("status", status).drop("__parts", "__payload", "__msg", "__payload_text")


def position_candidates(log: DataFrame) -> DataFrame:
    """Accepted position records with arrival order (copies not removed)."""
    return with_arrival(classify_positions(log).where(F.col("status") == "kept"))


def profile_candidates(log: DataFrame) -> DataFrame:
    """Accepted device-message records with arrival order."""
    return with_arrival(classify_profiles(log).where(F.col("status") == "kept"))


def classify_record_jobs(log: DataFrame) -> DataFrame:
    """One pass over the collection topic with the outcome of both consuming jobs.

    Adds ``jobs``: an array of ``(job, status, reason)`` for the ``position``
    and ``profile`` jobs, so reports over both jobs split and parse each record
    once.
    """
    prof = classify_profiles(log)
    pos_reason = (
        F.when(_short(F.col("field_count")), F.lit("short_record"))
        .when(F.col("device_id") == F.lit(""), F.lit("missing_key"))
        .when(F.col("device_time").isNull(), F.lit("bad_time"))
    )
    pos_status = F.when(pos_reason.isNull(), F.lit("kept")).otherwise(F.lit("rejected"))
    jobs = F.array(
        F.struct(F.lit("position").alias("job"), pos_status.alias("status"), pos_reason.alias("reason")),
        F.struct(F.lit("profile").alias("job"), F.col("status"), F.col("reason")),
    )
    return prof.withColumn("jobs", jobs)
