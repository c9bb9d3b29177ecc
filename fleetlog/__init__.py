"""fleetlog: device-telemetry ingestion and analytics on Apache Spark.

The library turns message logs of JSON envelopes and pipe-delimited device
records into a deduplicated time-series history, keeps each device's latest
position and profile, answers time-range lookups, tracks consumer offsets and
sets malformed records aside with a reason.  Every job is a DataFrame plan, so
the same transformations serve batch reads and Structured Streaming.
"""

__version__ = "0.1.0"
