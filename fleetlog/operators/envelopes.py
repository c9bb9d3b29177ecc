"""History-topic envelopes: parse once, classify, and resolve the event time.

Classification of a record for the history job, first reason wins:

* ``bad_json``    value is NULL or not a JSON object;
* ``missing_type`` the object has no ``type``;
* dropped         ``type`` is not ``ts`` ignoring case (no trimming), no reject;
* ``missing_key`` business id, instruction type or data code is absent;
* ``bad_time``    the event time is not a strict ``yyyy-MM-dd HH:mm:ss``.

The event time is the device time unless it is absent, empty or the word
``null``; then it is the service time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlog.functions.envelope import MSG_FIELDS, is_json_object, is_missing_time, parse_data, parse_outer
from fleetlog.functions.keys import row_key
from fleetlog.functions.times import parse_utc_time, utc_date
from fleetlog.operators.logs import with_arrival, with_computed

TS_TYPE = "ts"
IDENTITY = ["business_sys_id", "instruction_type", "event_time", "data_code"]
HISTORY_VALUES = ["data_json", "data_name", "device_type", "device_id"]
HISTORY_COLUMNS = [*IDENTITY, "row_key", *HISTORY_VALUES, "event_date"]


def parse_envelopes(log: DataFrame) -> DataFrame:
    """Add the parsed envelope fields as text columns next to the log columns.

    ``parsed`` is true when the value is a JSON object; otherwise every parsed
    column is NULL.  Leaves come back exactly as sent after JSON unescaping.
    Each value is parsed once: the outer envelope, then the data object.
    """
    staged = with_computed(log, __outer=parse_outer(F.col("value")))
    # A column of its own: the test reads the whole text, and the fields below each ask for its result.
    staged = with_computed(staged, parsed=is_json_object(F.col("__outer"), F.col("value")))
    ok = F.col("parsed")
    staged = with_computed(
        staged,
        msg_type=F.when(ok, F.col("__outer.type")),
        data_json=F.when(ok, F.col("__outer.data")),
        __data=F.when(ok, parse_data(F.col("__outer.data"))),
    )
    msg = F.col("__data.content.msg")
    cols = [
        F.col("__data.businessSysId").alias("business_sys_id"),
        *[msg.getField(src).alias(dst) for src, dst in MSG_FIELDS.items()],
    ]
    return staged.select(*log.columns, "parsed", "msg_type", *cols, "data_json")


def is_ts_type(msg_type) -> F.Column:
    """``type`` equals ``ts`` ignoring case, without trimming; NULL counts as false."""
    return F.coalesce(F.lower(msg_type) == F.lit(TS_TYPE), F.lit(False))


def filter_message_type(parsed: DataFrame, msg_type: str = TS_TYPE) -> DataFrame:
    """Parsed envelopes whose ``type`` equals ``msg_type`` ignoring case (no trimming)."""
    wanted = F.coalesce(F.lower(F.col("msg_type")) == F.lit(msg_type.lower()), F.lit(False))
    return parsed.where(F.col("parsed") & wanted)


def resolve_event_time(parsed: DataFrame) -> DataFrame:
    """Add ``event_text``, ``fallback`` and ``event_time`` (UTC)."""
    fallback = is_missing_time(F.col("device_time"))
    text = F.when(fallback, F.col("service_time")).otherwise(F.col("device_time"))
    staged = with_computed(parsed, fallback=fallback, event_text=text)
    return with_computed(staged, event_time=parse_utc_time(F.col("event_text")))


def classify_envelopes(log: DataFrame) -> DataFrame:
    """Parse and classify every record: adds ``status`` and ``reason``.

    ``status`` is ``kept``, ``dropped`` (not a ts message) or ``rejected``;
    ``reason`` is set for rejected records only.
    """
    df = resolve_event_time(parse_envelopes(log))
    ts = is_ts_type(F.col("msg_type"))
    reason = (
        F.when(~F.col("parsed"), F.lit("bad_json"))
        .when(F.col("msg_type").isNull(), F.lit("missing_type"))
        .when(~ts, F.lit(None))
        .when(
            F.col("business_sys_id").isNull() | F.col("instruction_type").isNull() | F.col("data_code").isNull(),
            F.lit("missing_key"),
        )
        .when(F.col("event_time").isNull(), F.lit("bad_time"))
    )
    staged = with_computed(df, reason=reason)
    status = F.when(F.col("reason").isNotNull(), F.lit("rejected")).when(ts, F.lit("kept")).otherwise(F.lit("dropped"))
    return staged.withColumn("status", status)


def accepted_readings(log: DataFrame) -> DataFrame:
    """The kept ts envelopes with their arrival order; copies are not removed."""
    return with_arrival(classify_envelopes(log).where(F.col("status") == "kept"))


def history_attributes(readings: DataFrame) -> DataFrame:
    """Derive ``row_key`` and ``event_date`` from the identity columns."""
    return readings.withColumn(
        "row_key", row_key(F.col("business_sys_id"), F.col("instruction_type"), F.col("event_time"), F.col("data_code"))
    ).withColumn("event_date", utc_date(F.col("event_time")))
