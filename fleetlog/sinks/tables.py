"""Idempotent writes of partitioned Parquet tables.

Overwriting files that the same job reads is unsafe, so an upsert first writes
the merged rows of the touched partitions to a staging folder of its own, then
publishes them with dynamic partition overwrite: only those partitions are
replaced.  A staged copy that was committed but not yet marked as published is
published before anything else, so a crash in between loses nothing; whatever
else writes to such a table calls :func:`publish_staged` first, lest the copy
overwrite newer rows later.  Merges keep the newest record, so replaying a batch
ends in the same table.  One writer per table is assumed.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlog.operators.joins import bounded_broadcast
from fleetlog.operators.latest import rank_by_time
from fleetlog.session import checkpoint_root
from fleetlog.sinks.files import committed_dirs, exists, is_complete, mark

# Upper bound on distinct partition values shipped as a broadcast filter.
MAX_TOUCHED_PARTITIONS = 100_000
# Tasks that can write one hash bucket at the same time.
TASKS_PER_PARTITION = 64
# Column that says which of a partition's tasks writes a row.
SHARE = "__share"
# Column that ranks the rows of one key.
RANK = "__rank"
# Starts the name of a staged copy.
MERGE = "merge-"
# Marks a staged copy whose rows are in the table.
PUBLISHED = "_PUBLISHED"


def _names(partition_by: str | Sequence[str]) -> list[str]:
    return [partition_by] if isinstance(partition_by, str) else list(partition_by)


def read_stored(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a stored table with its declared schema (partition column included)."""
    return spark.read.schema(schema).parquet(path)


def laid_out(
    df: DataFrame,
    partitions: Sequence[str],
    cluster_by: Sequence[str] = (),
    by_range: bool = True,
    files: DataFrame | None = None,
    key: Sequence[str] = (),
    newest: Sequence[str] = (),
) -> DataFrame:
    """``df`` as tasks write it into ``partitions``: moved once and sorted once.

    With ``by_range`` rows are range-partitioned on the partition columns and
    ``cluster_by``, so a large partition (one busy day) is split over many
    tasks, each task writes few files, and each file covers a narrow key range
    (tight min/max statistics for pushdown).  Otherwise rows are hashed on the
    partition column and a share of ``cluster_by``: right for hash buckets, of
    which a small one is written by one task and a large one by several.
    Rows are sorted within tasks either way.
    ``files`` has the partition columns and ``files``, and sets into how many files at most
    the rows of each partition go; evenly spread, they are not clustered between files.

    With ``key``, which begins with ``cluster_by``, each partition keeps of every key only
    the row with the greatest ``newest`` columns.  Rows of one key meet in the task that
    writes them, so that takes no shuffle or sort of its own.
    """
    order = [*partitions, *cluster_by]
    same = [*partitions, *key]
    if by_range and files is None:
        placed = df.repartitionByRange(*[F.col(c) for c in order])
    else:
        placed, shares = df, F.lit(TASKS_PER_PARTITION)
        if files is not None:
            placed = df.join(bounded_broadcast(files, MAX_TOUCHED_PARTITIONS), partitions, "left")
            shares = F.coalesce("files", F.lit(1))
        share = F.pmod(F.xxhash64(*(cluster_by or partitions)), shares)
        placed = placed.withColumn(SHARE, share).repartition(*partitions, SHARE)
        same.append(SHARE)  # a function of the key; naming it shows Spark that the rows are together
    if key:
        placed = rank_by_time(placed, same, [F.col(c).desc() for c in newest], 1, RANK)
    return placed.sortWithinPartitions(*order).select(*df.columns)


def write_partitioned(
    df: DataFrame,
    path: str,
    partition_by: str | Sequence[str],
    cluster_by: Sequence[str] = (),
    dynamic: bool = False,
    by_range: bool = True,
    reshuffle: bool = True,
    append: bool = False,
    files: DataFrame | None = None,
    key: Sequence[str] = (),
    newest: Sequence[str] = (),
) -> None:
    """Write ``df`` partitioned by ``partition_by``, or add it to what is there with ``append``.

    Rows are moved and sorted as :func:`laid_out` says.  ``reshuffle=False`` writes them
    as they come, for input that is already clustered (a staged copy).
    """
    partitions = _names(partition_by)
    shaped = laid_out(df, partitions, cluster_by, by_range, files, key, newest) if reshuffle else df
    writer = shaped.write.mode("append" if append else "overwrite").partitionBy(*partitions)
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)


def publish_staged(
    spark: SparkSession, target: str, schema: T.StructType, partition_by: str | Sequence[str], staging: str
) -> None:
    """Put merges that were staged but not published into the table.

    There is at most one: a writer publishes what it staged before it stages more.
    """
    done = set(committed_dirs(spark, staging, MERGE, PUBLISHED))
    for name in committed_dirs(spark, staging, MERGE):
        if name not in done:
            staged = read_stored(spark, f"{staging}/{name}", schema)
            write_partitioned(staged, target, partition_by, dynamic=True, reshuffle=False)
            _empty_left_partitions(staged, target, _names(partition_by), f"{staging}/touched-{name}")
            mark(spark, f"{staging}/{name}", PUBLISHED)


def _empty_left_partitions(staged: DataFrame, target: str, partitions: list[str], touched: str) -> None:
    """Empty the touched partitions to which a merge gave no rows: overwriting skips them."""
    spark = staged.sparkSession
    if not is_complete(spark, touched):
        return
    keys = spark.read.schema(staged.select(*partitions).schema).parquet(touched)
    for key in keys.join(staged.select(*partitions).distinct(), partitions, "left_anti").collect():
        folder = "/".join([target, *(f"{name}={value}" for name, value in key.asDict().items())])
        if exists(spark, folder):
            staged.drop(*partitions).limit(0).write.mode("overwrite").parquet(folder)


def upsert_partitions(
    spark: SparkSession,
    target: str,
    schema: T.StructType,
    partition_by: str | Sequence[str],
    touched: DataFrame,
    combine: Callable[[DataFrame | None], DataFrame],
    staging: str,
    cluster_by: Sequence[str] = (),
    by_range: bool = True,
    touched_bound: int | None = None,
    rows_move: bool = False,
    files: DataFrame | None = None,
    key: Sequence[str] = (),
    newest: Sequence[str] = (),
) -> None:
    """Replace the ``touched`` partitions of ``target`` with ``combine(existing)``.

    ``touched`` has the partition columns and names the partitions the
    batch writes.  ``combine`` receives the stored rows of those partitions
    (``None`` for a new table) and returns their full new content.
    ``touched_bound`` states a known upper bound on distinct partitions (such
    as a bucket count); within the broadcast limit it saves the size check.
    ``staging`` is the table's folder for staged copies.  A copy is already
    clustered, so publishing it moves no rows between tasks.  ``rows_move`` says that a
    merge can leave a partition without rows, which is then emptied.  ``files``, ``key`` and
    ``newest`` are as for :func:`laid_out`.
    """
    partitions = _names(partition_by)
    if not is_complete(spark, target):
        rows = combine(None).select(*schema.fieldNames())
        write_partitioned(rows, target, partitions, cluster_by, by_range=by_range, key=key, newest=newest)
        return
    publish_staged(spark, target, schema, partitions, staging)
    name = f"{MERGE}{uuid.uuid4().hex}"
    touched = touched.distinct()
    if rows_move:
        touched = stage_once(touched, f"{staging}/touched-{name}")
    if touched_bound is not None and touched_bound <= MAX_TOUCHED_PARTITIONS:
        keys = F.broadcast(touched)
    else:
        keys = bounded_broadcast(touched, MAX_TOUCHED_PARTITIONS)
    existing = read_stored(spark, target, schema).join(keys, partitions, "left_semi")
    merged = combine(existing).select(*schema.fieldNames())
    write_partitioned(
        merged, f"{staging}/{name}", partitions, cluster_by, by_range=by_range, files=files, key=key, newest=newest
    )
    publish_staged(spark, target, schema, partitions, staging)


def stage_once(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` unless a committed copy is there; read it back.

    Cuts the lineage of a value read several times in one batch: it is
    computed once, kept on the shared file system (so losing an executor loses
    nothing), and a retry of the batch reuses it.
    """
    spark = df.sparkSession
    if not is_complete(spark, path):
        df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def replace_partition(df: DataFrame, target: str, partition_col: str, value: str, cluster_by: Sequence[str] = ()) -> None:
    """Make ``df`` the whole content of the partition ``value``; other partitions stay.

    All rows of ``df`` belong to that partition.  Without rows the partition ends up empty.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    rows = df.checkpoint()  # read three times: is there a row, its range bounds, the write
    partition = f"{target.rstrip('/')}/{partition_col}={value}"
    if not rows.isEmpty() or not exists(spark, target):
        write_partitioned(rows, target, partition_col, cluster_by, dynamic=True)
    elif exists(spark, partition):
        rows.drop(partition_col).write.mode("overwrite").parquet(partition)
