"""Delimited device records: 14 pipe-separated positional fields, no quoting.

Splitting keeps empty fields, trailing ones included, so a value with n pipes
has n + 1 fields; a field past the end reads as NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Positional field names of a collection-topic record, fields 0 to 13.
RECORD_FIELDS = [
    "message_id",
    "channel",
    "device_type",
    "source_id",
    "instruction_type",
    "data_code",
    "payload",
    "device_time",
    "service_time",
    "router_type",
    "router_id",
    "longitude",
    "latitude",
    "device_id",
]
FIELD_INDEX = {name: i for i, name in enumerate(RECORD_FIELDS)}
REQUIRED_FIELDS = len(RECORD_FIELDS)
DEVICE_MSG = "devicemsg"


def split_fields(value: Column) -> Column:
    """Split on every ``|``; empty fields are kept."""
    return F.split(value, r"\|", -1)


def field_count(value: Column) -> Column:
    """Number of fields of a record (NULL for a NULL value, in any SQL mode)."""
    return F.when(value.isNotNull(), F.size(split_fields(value))).cast("int")


def field(parts: Column, name: str) -> Column:
    """Field ``name`` of split parts, NULL when the record is too short."""
    return F.get(parts, FIELD_INDEX[name])


def is_device_msg(parts: Column) -> Column:
    """Field 5 equals ``deviceMsg`` ignoring case, with no trimming."""
    return F.coalesce(F.lower(field(parts, "data_code")) == F.lit(DEVICE_MSG), F.lit(False))


# Digits with an optional sign, fraction and exponent; no type suffixes, NaN or Infinity.
DECIMAL = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def to_double(text: Column) -> Column:
    """Coordinate text to DOUBLE; ``null``, empty, non-numeric or too large give NULL."""
    number = text.try_cast("double")
    return F.when(text.rlike(DECIMAL) & (F.abs(number) < F.lit(float("inf"))), number)
