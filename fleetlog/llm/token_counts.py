"""Lengths of the documents in flat token files that have no index.

A file is nothing but token ids of one width, each document followed by an end id.  Files are
read in blocks, and each block's ends are found at once by comparing all its ids.  A document
may begin blocks before the one it ends in, so a running maximum over the blocks of a file
tells each block where the last document before it ended, and a running sum how many did.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlog.llm.tables import computed_once

#: Ids that one task step reads at once.
BLOCK_IDS = 1 << 22


def _open(path: str) -> pa.NativeFile:
    uri = re.sub(r"^(\w+):/(?!/)", r"\1:///", path)
    files, name = pyarrow.fs.FileSystem.from_uri(uri)
    return files.open_input_file(name)


def document_lengths(
    spark: SparkSession, folder: str, end_id: int, id_type: str = "<u4", block_ids: int = BLOCK_IDS
) -> DataFrame:
    """One row per document: ``file``, ``document``, ``start`` and ``n_tokens``.

    ``document`` counts from 0 in the file, ``start`` is its first id's place, ``n_tokens`` leaves
    out the end id.  Ids after the last end are a document too; an id cut short at the
    end of a file is not read.  ``id_type`` is the ids' numpy type.
    """
    width = np.dtype(id_type).itemsize
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    files = files.select(F.col("path").alias("file"), F.floor(F.col("length") / width).alias("ids")).where("ids > 0")
    last = F.floor((F.col("ids") - 1) / block_ids)
    blocks = files.select("file", "ids", F.explode(F.sequence(F.lit(0).cast("bigint"), last)).alias("block"))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, ids, block in zip(*(column.to_pylist() for column in batch.columns)):
                first = block * block_ids
                with _open(file) as source:
                    held = source.read_at(min(block_ids, ids - first) * width, first * width)
                ends = first + np.flatnonzero(np.frombuffer(held, id_type) == end_id)
                starts = pa.array(np.concatenate([ends[:0], ends[:-1] + 1]), pa.int64())
                if len(ends):
                    starts = pa.concat_arrays([pa.nulls(1, pa.int64()), starts])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([file] * len(ends), pa.string()), pa.array([block] * len(ends), pa.int64()),
                     pa.array(np.arange(len(ends))), starts, pa.array(ends)],
                    ["file", "block", "place", "start", "end"],
                )

    # Tasks take blocks in turn, however they lie in files.
    spread = blocks.repartition(spark.sparkContext.defaultParallelism * 4, "file", "block")
    ends = computed_once(spread.mapInArrow(scan, "file string, block bigint, place bigint, start bigint, end bigint"))
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.groupBy("file", "block").agg(F.count("*").alias("ended"), F.max("end").alias("last"))
    carried = carried.select(
        "file", "block",
        F.coalesce(F.sum("ended").over(earlier), F.lit(0)).alias("before"),
        F.coalesce(F.max("last").over(earlier) + 1, F.lit(0)).alias("begun"),
    )
    start = F.coalesce("start", "begun")
    whole = ends.join(carried, ["file", "block"]).select(
        "file", (F.col("before") + F.col("place")).alias("document"), start.alias("start"), (F.col("end") - start).alias("n_tokens")
    )
    total = ends.groupBy("file").agg(F.count("*").alias("ended"), (F.max("end") + 1).alias("begun"))
    begun = F.coalesce("begun", F.lit(0))
    rest = files.join(total, "file", "left").where(F.col("ids") > begun)
    rest = rest.select("file", F.coalesce("ended", F.lit(0)).alias("document"), begun.alias("start"), (F.col("ids") - begun).alias("n_tokens"))
    return whole.unionByName(rest)
