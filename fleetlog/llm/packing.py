"""Packing of documents into training sequences of several lengths.

Documents are routed to tiers by length.  A document longer than the window fills whole
windows first, and its rest is routed like a short document.  Starting with the longest
rest, a sequence of the smallest tier that holds it is opened, and its gap is filled with
the longest shorter rests that fit; what gap remains is filled by cutting one more.  Only
a last sequence can stay partly empty, so there is next to no padding.

Sequences of one length are counted into step groups that hold equally many tokens, so
every training step costs the same whichever length it uses.

Documents are packed in runs of neighbours, each by the task that reads it, so no text is
shuffled.  The packed pieces are stored once.  From the number of sequences in each run all
sequences and step groups are then numbered in the order in which the documents are stored:
an order of the documents, such as a mix of their sources, becomes the order of training, and
only the last step group of each length can stay partly empty.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlog.llm.tables import computed_once, corpus_table
from fleetlog.llm.tokens import encoder, slices
from fleetlog.operators.joins import bounded_broadcast
from fleetlog.session import new_work_dir

#: Sequence lengths in tokens, all powers of two; the last is the window.
TIERS = (256, 512, 1024, 2048)
#: Tokens of one training step.
STEP_TOKENS = 1 << 19
#: Runs of documents, each about 12 MB of text, whose numbers are broadcast; more are joined.
MAX_BROADCAST_RUNS = 1_000_000

#: A packed piece.  ``file`` and ``row`` name its run, in which ``sequence`` counts all sequences
#: and ``turn`` those of the same length.
RUN_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, `offset` bigint, sequence_tokens int, "
    "ids binary, file string, row bigint, sequence bigint, turn bigint"
)


def plan_sequences(lengths: np.ndarray, tiers: tuple[int, ...] = TIERS) -> tuple[np.ndarray, np.ndarray]:
    """Places of documents of the given lengths.

    Returns pieces as rows (document, start, length, sequence, offset) ordered by document
    and start, and the tier of each sequence.
    """
    window = tiers[-1]
    full = lengths // window
    owner = np.repeat(np.arange(len(lengths)), full)
    turn = np.arange(len(owner)) - np.repeat(np.cumsum(full) - full, full)
    whole = np.column_stack(
        [owner, turn * window, np.full(len(owner), window), np.arange(len(owner)), np.zeros(len(owner), np.int64)]
    )
    waiting: list[list[tuple[int, int]]] = [[] for _ in range(window)]
    present = 0  # bit n is set while a rest of n tokens waits
    for document in np.flatnonzero(lengths % window).tolist():
        rest = int(lengths[document] % window)
        waiting[rest].append((document, int(lengths[document]) - rest))
        present |= 1 << rest
    pieces, sizes = [], []
    while present:
        room = size = next(tier for tier in tiers if tier >= present.bit_length() - 1)
        while room and present:
            fitting = present & ((1 << (room + 1)) - 1)
            longer = present >> (room + 1)
            rest = fitting.bit_length() - 1 if fitting else room + (longer & -longer).bit_length()
            taken = min(rest, room)
            document, start = waiting[rest].pop()
            if not waiting[rest]:
                present ^= 1 << rest
            if taken < rest:
                waiting[rest - taken].append((document, start + taken))
                present |= 1 << (rest - taken)
            pieces.append((document, start, taken, len(owner) + len(sizes), size - room))
            room -= taken
        sizes.append(size)
    rows = np.concatenate([whole, np.array(pieces, np.int64).reshape(-1, 5)])
    return rows[np.lexsort((rows[:, 1], rows[:, 0]))], np.concatenate([np.full(len(owner), window), sizes]).astype(np.int64)


def _stored_order(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` with the ``file`` and ``row`` that they are stored in.

    Rows that come from no file are taken as one file for each partition.
    """
    if documents.inputFiles():
        place = [F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row")]
    else:
        place = [F.lpad(F.spark_partition_id(), 9, "0").alias("file"), F.monotonically_increasing_id().alias("row")]
    return documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text", *place)


def _runs(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The batch cut where another file begins or an earlier part of it, and by size."""
    file, row = batch["file"].dictionary_encode().indices.to_numpy(), batch["row"].to_numpy()
    breaks = np.flatnonzero((file[1:] != file[:-1]) | (row[1:] < row[:-1])) + 1
    for low, high in pairwise([0, *breaks.tolist(), batch.num_rows]):
        yield from slices(batch.slice(low, high - low), 1)


def _numbered_runs(packed: DataFrame, tiers: tuple[int, ...]) -> DataFrame:
    """Per run, ``file`` and ``row``, the sequences of each tier in all runs ``before`` it.

    Runs are added up within their file, and files among each other.
    """
    names = [f"of_{tier}" for tier in tiers]
    counts = [F.count_if(F.col("sequence_tokens") == tier).alias(name) for tier, name in zip(tiers, names)]
    runs = computed_once(packed.where("`offset` = 0").groupBy("file", "row").agg(*counts))

    def earlier(window: Window) -> list[F.Column]:
        return [F.coalesce(F.sum(name).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) for name in names]

    # One row for each file.  Longer names come later: part-100000 follows part-99999.
    files = runs.groupBy("file").agg(*[F.sum(name).alias(name) for name in names])
    files = files.select("file", F.array(*earlier(Window.orderBy(F.length("file"), "file"))).alias("in_files"))
    within = runs.select("file", "row", F.array(*earlier(Window.partitionBy("file").orderBy("row"))).alias("in_file"))
    before = F.zip_with("in_files", "in_file", lambda a, b: a + b)
    return within.join(files, "file").select("file", "row", before.alias("before"))


def pack_documents(
    documents: DataFrame, vocabulary_dir: str, tiers: tuple[int, ...] = TIERS, step_tokens: int = STEP_TOKENS
) -> DataFrame:
    """One row per piece of a document, with its token ids and its place in a sequence.

    Columns: ``doc_id``; ``start`` and ``length`` in the document's ids, which end with the
    end id; ``doc_tokens``, all its ids; ``sequence_id`` and ``offset`` there;
    ``sequence_tokens``, the sequence's tier; ``step_id``; ``ids`` as little-endian unsigned
    32-bit integers.  Sequences are numbered from 0 in the order in which ``documents`` are
    stored.  A null or empty text is a document of the end id alone.  Rows that share an id are
    documents of their own.  Other columns of ``documents`` are ignored.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (run for whole in batches if whole.num_rows for run in _runs(whole)):
            ids, bounds = encoder(vocabulary_dir).encode_documents(batch["text"])
            rows, sizes = plan_sequences(np.diff(bounds), tiers)
            turn = np.zeros(len(sizes), np.int64)
            for tier in tiers:
                own = np.flatnonzero(sizes == tier)
                turn[own] = np.arange(len(own))
            document, start, length, sequence, offset = rows.T
            ends = np.concatenate([[0], np.cumsum(length)]) * 4
            first = pa.array(np.zeros(len(rows), np.int64))
            columns = [
                batch["doc_id"].take(pa.array(document)),
                *map(pa.array, (start, length, np.diff(bounds)[document], offset, sizes[sequence].astype(np.int32))),
                pa.Array.from_buffers(
                    pa.binary(), len(rows), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(ids)]
                ),
                batch["file"].take(first),
                batch["row"].take(first),
                *map(pa.array, (sequence, turn[sequence])),
            ]
            names = "doc_id start length doc_tokens offset sequence_tokens ids file row sequence turn".split()
            yield pa.RecordBatch.from_arrays(columns, names)

    spark = documents.sparkSession
    folder = new_work_dir(spark, "packed")
    _stored_order(documents).mapInArrow(pack, RUN_SCHEMA).write.option("compression", "zstd").parquet(folder)
    packed = spark.read.schema(RUN_SCHEMA).parquet(folder)
    runs = bounded_broadcast(_numbered_runs(packed, tiers), MAX_BROADCAST_RUNS)
    tier = F.array_position(F.array(*map(F.lit, tiers)), F.col("sequence_tokens")).cast("int") - 1
    group = F.floor((F.get("before", tier) + F.col("turn")) / F.greatest(F.lit(step_tokens) / F.col("sequence_tokens"), F.lit(1)))
    earlier = F.aggregate("before", F.lit(0).cast("bigint"), lambda total, n: total + n)
    return packed.join(runs, ["file", "row"]).select(
        "doc_id", "start", "length", "doc_tokens", (earlier + F.col("sequence")).alias("sequence_id"), "offset",
        "sequence_tokens", (group * len(tiers) + tier).cast("bigint").alias("step_id"), "ids",
    )


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every piece of every document lies, with a checksum in place of its ids.

    The vocabulary folder is the environment variable TOKENIZER_DIR.
    """
    packed = pack_documents(corpus_table(spark, tables_dir, "documents"), os.environ["TOKENIZER_DIR"])
    columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "sequence_tokens", "step_id"]
    return packed.withColumn("ids_crc32", F.crc32("ids")).select(*columns)


def pack_corpus(documents: DataFrame) -> DataFrame:
    """The packed pieces of the documents with their ids, numbered in the documents' stored order."""
    return pack_documents(documents, os.environ["TOKENIZER_DIR"])
