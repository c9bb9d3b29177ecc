"""The JSON envelope of the history topic, parsed with a declared schema.

``{"type": .., "data": {"businessSysId": .., "content": {"msg": {..}}, ..}}``.
Every leaf is read as text.  The outer parse keeps ``data`` as JSON text (the
stored payload) and a corrupt-record column that flags values that are not a
JSON object; the inner parse reads the key fields out of ``data``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

CORRUPT = "_corrupt_record"

# Leaves under data.content.msg that the ingest reads, and their column names.
MSG_FIELDS = {
    "instructionType": "instruction_type",
    "dataCode": "data_code",
    "dataName": "data_name",
    "deviceType": "device_type",
    "deviceID": "device_id",
    "deviceTime": "device_time",
    "serviceTime": "service_time",
}

OUTER_SCHEMA = T.StructType(
    [
        T.StructField("type", T.StringType()),
        T.StructField("data", T.StringType()),
        T.StructField(CORRUPT, T.StringType()),
    ]
)

DATA_SCHEMA = T.StructType(
    [
        T.StructField("businessSysId", T.StringType()),
        T.StructField(
            "content",
            T.StructType(
                [T.StructField("msg", T.StructType([T.StructField(k, T.StringType()) for k in MSG_FIELDS]))]
            ),
        ),
    ]
)

# Keys of a device-message payload (field 6 of a profile record).
PAYLOAD_FIELDS = {
    "softVersion": "soft_version",
    "hardwareVersion": "hardware_version",
    "deliveryMethod": "delivery_method",
    "version": "protocol_version",
}
PAYLOAD_SCHEMA = T.StructType([T.StructField(k, T.StringType()) for k in PAYLOAD_FIELDS] + [T.StructField(CORRUPT, T.StringType())])

# Standard JSON only: no single-quoted strings.
JSON_OPTIONS = {"columnNameOfCorruptRecord": CORRUPT, "mode": "PERMISSIVE", "allowSingleQuotes": "false"}


def parse_outer(value: Column) -> Column:
    """Struct ``(type, data, _corrupt_record)``; NULL for NULL or empty text."""
    return F.from_json(value, OUTER_SCHEMA, JSON_OPTIONS)


def is_json_object(parsed: Column, text: Column | None = None) -> Column:
    """True when a permissive parse produced an object with no corrupt record.

    Given the parsed ``text``, also require that it is one JSON value and no more:
    the parser itself stops reading at the object's closing brace.  Put in an array, the
    text must be its only element; a text that closes the array itself hides what follows,
    and shows by hiding an element put after it.  Only a text with a closing bracket can do so.
    """
    ok = parsed.isNotNull() & parsed.getField(CORRUPT).isNull()
    if text is not None:
        alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
        open_end = ~F.contains(text, F.lit("]")) | (F.json_array_length(F.concat(F.lit("["), text, F.lit(",0]"))) == 2)
        ok = ok & alone & open_end
    return F.coalesce(ok, F.lit(False))


def parse_data(data_text: Column) -> Column:
    """Struct of the business id and message leaves read from the data object."""
    return F.from_json(data_text, DATA_SCHEMA, {"allowSingleQuotes": "false"})


def parse_payload(payload: Column) -> Column:
    """Struct of the device-message payload keys, with a corrupt-record column."""
    return F.from_json(payload, PAYLOAD_SCHEMA, JSON_OPTIONS)


def is_missing_time(text: Column) -> Column:
    """Absent, empty or the word ``null``: the device time falls back."""
    return text.isNull() | (text == F.lit("")) | (text == F.lit("null"))
