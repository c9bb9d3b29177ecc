"""The consumer-offset ledger as versioned Parquet snapshots.

Each commit writes the whole (small) ledger as a new version folder; a reader takes the
newest one.  A version is written aside and then renamed to its number in one step, so the
replacement of all keys in it is atomic for readers, and a crash mid-write leaves the
previous version current.

Jobs may share a ledger.  Only one of them can take a number; the others read the version
that was faster, put their own rows into it and try the next number.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlog.operators.offsets import LEDGER_KEY, merge_ledger
from fleetlog.sinks.files import committed_dirs, publish
from fleetlog.sources.tables import LEDGER_SCHEMA

VERSION_PREFIX = "v="


class LedgerStore:
    """Next offsets per ``(group_id, topic, partition)`` kept under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _path(self, version: int) -> str:
        return f"{self.root}/{VERSION_PREFIX}{version:08d}"

    def _newest(self) -> int:
        """Number of the current version, 0 before the first commit."""
        names = committed_dirs(self.spark, self.root, VERSION_PREFIX)
        return max((int(name[len(VERSION_PREFIX):]) for name in names), default=0)

    def _read(self, version: int) -> DataFrame:
        if not version:
            return self.spark.createDataFrame([], LEDGER_SCHEMA)
        return self.spark.read.schema(LEDGER_SCHEMA).parquet(self._path(version))

    def read(self) -> DataFrame:
        """The current ledger (empty before the first commit)."""
        return self._read(self._newest())

    def _publish(self, change: Callable[[DataFrame], DataFrame]) -> None:
        """Make ``change`` of the current ledger the next version, whoever else commits."""
        staged = f"{self.root}/staged-{uuid.uuid4().hex}"
        refused = None
        while True:
            version = self._newest()
            if version == refused:
                raise RuntimeError(f"{self._path(version + 1)} is in the way: it is no complete version")
            ledger = change(self._read(version)).select(*LEDGER_KEY, "until_offset")
            ledger.coalesce(1).write.mode("overwrite").parquet(staged)
            if publish(self.spark, staged, self._path(version + 1)):
                return
            refused = version

    def replace(self, ledger: DataFrame) -> None:
        """Publish ``ledger`` as the next version."""
        self._publish(lambda _: ledger)

    def commit(self, updates: DataFrame, monotonic: bool = False) -> None:
        """Replace or add the rows named by ``updates`` in one new version.

        ``monotonic`` keeps the greater of the stored and the new offset, for
        consumers whose batches may reach a partition out of offset order.
        """
        # One row per topic partition; computed once, however often the commit is tried.
        updates = self.spark.createDataFrame(updates.select(*LEDGER_KEY, "until_offset").collect(), LEDGER_SCHEMA)

        def change(ledger: DataFrame) -> DataFrame:
            if not monotonic:
                return merge_ledger(ledger, updates)
            stored = ledger.withColumnRenamed("until_offset", "stored")
            # greatest() passes over the NULL of a partition that is not stored yet.
            later = F.greatest("until_offset", "stored").alias("until_offset")
            return merge_ledger(ledger, updates.join(stored, LEDGER_KEY, "left").select(*LEDGER_KEY, later))

        self._publish(change)
