"""Near-duplicate groups of texts by SimHash fingerprints.

A text's 64-bit fingerprint has a bit set where over half of its word shingles' hashes
have it set.  Two texts are linked if their fingerprints differ in at most ``distance``
bits; a group is what links reach.

Fingerprints are cut into ``distance // 2 + 1`` segments, so that two linked ones differ
by at most one bit in some segment.  Each segment is indexed once for every bit of it
with that bit deleted: segments at most one bit apart share such a variant.  Fingerprints
that share a variant meet in one run of equal keys and are compared in full.  Equal
fingerprints are merged before, and a run yields a spanning forest of its links and never
all pairs, so large groups of copies cost little more than their number.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlog.llm.components import connected_components
from fleetlog.llm.tables import computed_once, corpus_table

BITS = 64
SHINGLE_WORDS = 4
SEED = 42
DISTANCE = 4
#: Runs up to this length are compared pair by pair, all at once.
SHORT_RUN = 16


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of one text; 0 without words, the whole sequence if shorter than a shingle."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate([[0], ends[:-1]])
    size = min(shingle_words, len(words))
    spans = zip(starts[: len(words) - size + 1].tolist(), (ends[size - 1 :] - 1).tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[s:e], SEED) for s, e in spans), np.uint64, len(words) - size + 1)
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 1 << 16):  # a long text's bits are not all unpacked at once
        block = hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprint_column(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of a text column as a signed 64-bit integer."""

    @F.arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        found = (fingerprint(t.as_py(), shingle_words) for t in texts)
        return pa.array(np.fromiter(found, np.uint64, len(texts)).view(np.int64))

    return simhash(text)


def _variants(value: Column, distance: int) -> Column:
    """Keys of all segments with one bit deleted; equal keys come from one place only."""
    segments = distance // 2 + 1
    edges = [BITS * i // segments for i in range(segments + 1)]
    keys = []
    for low, high in zip(edges, edges[1:]):
        segment = F.shiftrightunsigned(value, low).bitwiseAND(F.lit((1 << (high - low)) - 1))
        for bit in range(high - low):
            below = segment.bitwiseAND(F.lit((1 << bit) - 1))
            above = F.shiftleft(F.shiftrightunsigned(segment, bit + 1), bit)
            keys.append(F.struct(F.lit(low + bit).alias("deleted"), above.bitwiseOR(below).alias("rest")))
    return F.array(*keys)


def _link_run(values: np.ndarray, distance: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Spanning forest of the links among the values, found by breadth-first search."""
    links, waiting, todo = [], values, []
    while len(waiting) or todo:
        if not todo:
            todo, waiting = [waiting[:1]], waiting[1:]
        front = todo.pop()
        for value in front:
            near = np.bitwise_count(waiting ^ value) <= distance
            if near.any():
                found, waiting = waiting[near], waiting[~near]
                links.append((np.full(len(found), value), found))
                todo.append(found)
            if not len(waiting):
                return links
    return links


def _link_sorted(keys: np.ndarray, values: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links within each run of equal keys."""
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    lengths = np.diff(np.append(starts, len(keys)))
    links = [(values[:0], values[:0])]
    for start, length in zip(starts[lengths > SHORT_RUN], lengths[lengths > SHORT_RUN]):
        links += _link_run(values[start : start + length], distance)
    left = np.repeat(np.where(lengths > SHORT_RUN, 0, starts + lengths), lengths)
    for step in range(1, SHORT_RUN):
        first = np.flatnonzero(np.arange(len(keys)) + step < left)
        if not len(first):
            break
        a, b = values[first], values[first + step]
        near = np.bitwise_count(a ^ b) <= distance
        links.append((a[near], b[near]))
    return tuple(np.concatenate(side) for side in zip(*links))


def linked_fingerprints(values: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints at most ``distance`` bits apart.

    ``values`` has one column of distinct fingerprints.  Not every pair is returned, but
    what pairs would connect is connected.
    """
    value = F.col(values.columns[0])
    indexed = values.select(value.alias("value"), F.explode(_variants(value, distance)).alias("key"))
    # Deleted bit and rest fit one integer: a segment has fewer than 57 bits.
    key = F.shiftleft(F.col("key.rest"), 6).bitwiseOR(F.col("key.deleted").cast("long"))
    met = indexed.select(key.alias("key"), "value").repartition("key").sortWithinPartitions("key")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []  # the last run, which the next batch may continue

        def links_of(parts: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
            a, b = _link_sorted(*(np.concatenate(side) for side in zip(*parts)), distance)
            pairs = np.unique(np.column_stack([np.minimum(a, b), np.maximum(a, b)]), axis=0).view(np.int64)
            return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

        for batch in batches:
            keys, found = batch.column(0).to_numpy(), batch.column(1).to_numpy().view(np.uint64)
            if not len(keys):
                continue
            last = int(np.searchsorted(keys, keys[-1]))
            if held and (last or held[0][0][0] != keys[0]):
                yield links_of([*held, (keys[:last], found[:last])])
                held = []
            elif last:
                yield links_of([(keys[:last], found[:last])])
            held.append((keys[last:], found[last:]))
        if held:
            yield links_of(held)

    return met.mapInArrow(link, "a bigint, b bigint").distinct()


def near_duplicate_groups(
    documents: DataFrame, distance: int = DISTANCE, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint`` (bigint) and ``component_id``.

    ``component_id`` is the smallest ``doc_id`` of the group, the document's own if it has
    no near duplicate.  Null and wordless texts have fingerprint 0 and form groups like
    any others.  Other columns of ``documents`` are ignored.
    """
    marked = documents.select("doc_id", fingerprint_column(F.col("text"), shingle_words).alias("fingerprint"))
    marked = computed_once(marked)
    kinds = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    groups = connected_components(linked_fingerprints(kinds.select("fingerprint"), distance))
    kinds = kinds.join(groups, kinds["fingerprint"] == groups["node"], "left")
    kinds = kinds.select("fingerprint", "first", F.coalesce("component", "fingerprint").alias("component"))
    smallest = kinds.groupBy("component").agg(F.min("first").alias("component_id"))
    named = kinds.join(smallest, "component").select("fingerprint", "component_id")
    return marked.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, with fingerprints as 16 hexadecimal digits."""
    groups = near_duplicate_groups(corpus_table(spark, tables_dir, "documents"))
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", digits.alias("fingerprint"), "component_id")


def keep_one_of_each_group(documents: DataFrame) -> DataFrame:
    """The document with the smallest id of every group, with all its columns, once.

    Documents without an id stay only where nobody in their group has one.
    """
    groups = near_duplicate_groups(documents)
    kept = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("kept"))
    found = documents.join(kept, documents["doc_id"].eqNullSafe(kept["kept"]), "left_semi")
    return found.dropDuplicates(["doc_id", "text"])
