"""Time parsing and labelling that never depends on the session time zone.

Message times are zoneless ``yyyy-MM-dd HH:mm:ss`` text.  They are read as UTC
wall time, strictly: only the first 19 characters count (so a fraction such as
``.456`` is ignored), every field must be zero-padded and the date must exist.
Labels and dates are derived from epoch seconds, so a session in any zone gives
the same text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TIME_PATTERN = "yyyy-MM-dd HH:mm:ss"
SECONDS_PER_DAY = 86400
SECONDS_PER_HOUR = 3600


def parse_utc_time(text: Column) -> Column:
    """Strictly parse the first 19 characters of ``text`` as a UTC timestamp.

    Returns NULL for NULL, short, unpadded or impossible times; never raises.
    """
    head = F.substring(text, 1, 19)
    parsed = F.try_to_timestamp(F.concat(head, F.lit("+0000")), F.lit(TIME_PATTERN + "Z"))
    return F.when(F.length(head) == 19, parsed)


def parse_local_time(text: Column, zone: str = "UTC") -> Column:
    """Strictly parse zoneless wall-time text as a time in ``zone``.

    ``zone`` is a region id (``Asia/Shanghai``) or an offset (``+08:00``).
    The instant does not depend on the session time zone.
    """
    wall = parse_utc_time(text)
    if zone in ("UTC", "Z", "+00:00"):
        return wall
    return F.to_utc_timestamp(wall, zone)


def millis_to_timestamp(text: Column) -> Column:
    """Epoch milliseconds given as text to a timestamp; non-numbers give NULL."""
    return F.timestamp_millis(text.try_cast("bigint"))


def utc_literal(text: str) -> Column:
    """A ``yyyy-MM-dd HH:mm:ss`` literal read as UTC wall time."""
    return parse_utc_time(F.lit(text))


def epoch_seconds(ts: Column) -> Column:
    """Whole epoch seconds of a timestamp (fractions dropped)."""
    return F.unix_seconds(ts)


def epoch_text(seconds: Column) -> Column:
    """Epoch seconds as decimal text, zero-padded on the left to 10 digits."""
    return F.format_string("%010d", seconds)


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / SECONDS_PER_DAY).cast("int"))


def utc_hour_start(ts: Column) -> Column:
    """The timestamp truncated to the start of its UTC hour."""
    secs = F.unix_seconds(ts)
    return F.timestamp_seconds(secs - F.pmod(secs, F.lit(SECONDS_PER_HOUR)))


def day_label(ts: Column) -> Column:
    """``yyyyMMdd`` of the UTC date."""
    return F.date_format(utc_date(ts), "yyyyMMdd")


def hour_label(ts: Column) -> Column:
    """``yyyy-MM-dd-HH`` of the UTC hour (24-hour clock, zero-padded)."""
    hour = F.floor(F.pmod(F.unix_seconds(ts), F.lit(SECONDS_PER_DAY)) / SECONDS_PER_HOUR)
    return F.concat(F.date_format(utc_date(ts), "yyyy-MM-dd"), F.lit("-"), F.lpad(hour.cast("string"), 2, "0"))


def utc_text(ts: Column) -> Column:
    """A timestamp written back as ``yyyy-MM-dd HH:mm:ss`` UTC wall time."""
    secs = F.unix_seconds(ts)
    hms = F.pmod(secs, F.lit(SECONDS_PER_DAY))
    return F.concat(
        F.date_format(utc_date(ts), "yyyy-MM-dd"),
        F.lit(" "),
        F.lpad(F.floor(hms / 3600).cast("string"), 2, "0"),
        F.lit(":"),
        F.lpad(F.floor(F.pmod(hms, F.lit(3600)) / 60).cast("string"), 2, "0"),
        F.lit(":"),
        F.lpad(F.pmod(hms, F.lit(60)).cast("string"), 2, "0"),
    )


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds as a double (microseconds kept)."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)
