"""Join helpers that keep broadcasts behind a checked size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest row count and size, measured as JSON text, shipped to every task as a broadcast.
DEFAULT_BROADCAST_ROWS = 100_000
MAX_BROADCAST_BYTES = 256 << 20


def bounded_broadcast(small: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``small`` for broadcast only within ``max_rows`` and ``MAX_BROADCAST_BYTES``.

    Measuring runs a cheap job over the (small) side.  Beyond the bound the
    frame is returned unmarked, and the join falls back to a shuffle join
    chosen by the optimizer.
    """
    size = F.coalesce(F.sum(F.octet_length(F.to_json(F.struct("*")))), F.lit(0))
    rows, text_bytes = small.agg(F.count(F.lit(1)), size).first()
    if rows <= max_rows and text_bytes <= MAX_BROADCAST_BYTES:
        return F.broadcast(small)
    return small
