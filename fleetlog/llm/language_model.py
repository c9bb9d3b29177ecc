"""Log-probabilities of texts under a word-pair model held in a Bloom filter.

The counts of all words and word pairs are quantised by logarithm and kept in a
log-frequency Bloom filter: an n-gram of level ``q`` is entered once for each of the levels
1 to ``q``, and its level is found again by asking for level 1, 2, ... until one is absent.
An n-gram can only be overestimated, and each further level is as unlikely as one false
answer.  The filter is built in segments where the counts are and is then broadcast.  Its
size follows the corpus up to ``MAX_FILTER_BYTES``; beyond that it keeps every n-gram, and
false answers become likelier.

A pair's probability is interpolated with its word's.  How much the pair weighs depends on
how often its first word was seen.  The weights are fitted on all distinct texts that were
learnt, as if each had not been counted; only a histogram of their tokens leaves the tasks.
Both that and the scores need no more of a text than the levels of its words and pairs, so
every text is looked up in the filter once and its levels are kept, two bytes a token.

Beside the model's score each text gets a plain score from exact word counts.  Counts of
the ``MAX_BROADCAST_WORDS`` most frequent words are broadcast; the others are joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlog.llm.tables import computed_once, corpus_table
from fleetlog.llm.tokens import slices
from fleetlog.llm.words import encode_words, hash_words, split_words, sums_by_text

#: Ratio of neighbouring count levels.
LEVEL_BASE = 1.5
MAX_LEVEL = 64
#: Filter bits for each entry, and bits that an entry sets.
BITS_PER_ENTRY = 8
PROBES = 5
MAX_FILTER_BYTES = 512 << 20
#: Parts in which n-grams are counted and the filter is built, by the first bits of a hash.
SEGMENT_BITS = 10
SEGMENTS = 1 << SEGMENT_BITS
#: Exact word counts that are broadcast, 16 bytes each.
MAX_BROADCAST_WORDS = 1_000_000
#: Text that is looked up at once, in bytes.
LOOKUP_BYTES = 4 << 20
#: Steps of the histogram for each doubling of how much likelier a pair makes a token.
RATIO_STEPS = 8
#: The step of tokens whose pair was never seen.
_UNSEEN = -(1 << 15)
#: Added to every word's count.
ADDED = 0.1

_END = np.uint64(xxhash.xxh64_intdigest(b"\n"))  # no word holds white space
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * _MIX
    return values ^ (values >> np.uint64(29))


def text_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words and text ends, of the pairs they close, and the bounds of each text."""
    words, bounds = split_words(texts)
    codes, distinct = encode_words(words)
    tokens = np.insert(hash_words(distinct)[codes], bounds[1:], _END)
    bounds = bounds + np.arange(len(bounds))
    before = np.concatenate([[_END], tokens[:-1]]).astype(np.uint64)
    return tokens, _mixed(_mixed(before) + tokens), bounds


def _lists(values: np.ndarray, bounds: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values))


def _summed(packed: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of lists of them, and the sum of the counts of each."""
    grams = pc.list_flatten(packed["grams"]).to_numpy().view(np.uint64)
    order = np.argsort(grams)
    grams = grams[order]
    starts = np.flatnonzero(np.append(True, grams[1:] != grams[:-1])[: len(grams)])
    n = pc.list_flatten(packed["n"]).to_numpy()[order].astype(np.int64)
    return grams[starts], np.add.reduceat(n, starts) if len(n) else n


def count_tokens(texts: DataFrame) -> DataFrame:
    """Counts of all words, text ends and pairs of them: a row for each segment of hashes.

    ``grams`` and ``n`` are the hashes of its words and ends and their exact counts, ``bits``
    its part of the filter, which holds the pairs too.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, 0)):
            tokens, closed, _ = text_tokens(batch.column(0))
            for pairs, grams in ((False, tokens), (True, closed)):
                grams, n = np.unique(grams, return_counts=True)
                # Hashes in order are in the order of their segments.
                segment, starts = np.unique(_segments(grams), return_index=True)
                bounds = np.append(starts, len(grams))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(segment), pa.array(np.full(len(segment), pairs)),
                     _lists(grams.view(np.int64), bounds), _lists(n.astype(np.int32), bounds)],
                    ["segment", "pairs", "grams", "n"],
                )

    def build(packed: pa.Table) -> pa.Table:
        words, n = _summed(packed.filter(pc.invert(packed["pairs"])))
        pairs, n_pairs = _summed(packed.filter(packed["pairs"]))
        bits = filter_bits(np.concatenate([words, pairs]), np.concatenate([n, n_pairs]))
        whole = np.array([0, len(words)])
        return pa.table(
            {"segment": packed["segment"][:1], "bits": pa.array([bits], pa.binary()),
             "grams": _lists(words.view(np.int64), whole), "n": _lists(n, whole)}
        )

    found = texts.select("text").mapInArrow(count, "segment bigint, pairs boolean, grams array<bigint>, n array<int>")
    return found.groupBy("segment").applyInArrow(build, "segment bigint, bits binary, grams array<bigint>, n array<bigint>")


@dataclass(frozen=True)
class CountFilter:
    """A Bloom filter in segments: its bits, and where each segment starts and how long it is."""

    bits: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray

    def levels(self, grams: np.ndarray) -> np.ndarray:
        """Level of each n-gram, 0 if it is not in the filter."""
        found = np.zeros(len(grams), np.int64)
        left = np.flatnonzero(self.sizes[_segments(grams)])
        for level in range(1, MAX_LEVEL + 1):
            segment = _segments(grams[left])
            held = np.ones(len(left), bool)
            for place in _places(grams[left], level, self.sizes[segment]):
                at = place + self.starts[segment]
                held &= (self.bits[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1
            left = left[held]
            if not len(left):
                break
            found[left] = level
        return found


def _segments(grams: np.ndarray) -> np.ndarray:
    return (grams >> np.uint64(64 - SEGMENT_BITS)).astype(np.int64)


def _places(grams: np.ndarray, level: int | np.ndarray, sizes: np.ndarray) -> Iterator[np.ndarray]:
    """Bits that an entry sets in a segment of the given size."""
    first = _mixed(grams + np.asarray(level, np.uint64) * _MIX)
    step = _mixed(first) | np.uint64(1)
    for turn in range(PROBES):
        yield ((first + np.uint64(turn) * step) % sizes.astype(np.uint64)).astype(np.int64)


def level_of(n: np.ndarray) -> np.ndarray:
    """Level of a count of at least 1."""
    return np.minimum(1 + np.floor(np.log(n) / np.log(LEVEL_BASE) + 1e-9).astype(np.int64), MAX_LEVEL)


def counts_of_levels() -> np.ndarray:
    """The middle of the counts of each level, from level 0."""
    edges = np.ceil(LEVEL_BASE ** np.arange(MAX_LEVEL + 1) - 1e-9)
    return np.concatenate([[0], (edges[:-1] + np.maximum(edges[1:] - 1, edges[:-1])) / 2])


def filter_bits(grams: np.ndarray, n: np.ndarray) -> bytes:
    """The part of the filter that holds the n-grams of one segment, each at the level of its count."""
    levels = level_of(n)
    size = min(int(levels.sum()) * BITS_PER_ENTRY + 7 & ~7, MAX_FILTER_BYTES // SEGMENTS * 8)
    entries = np.repeat(grams, levels)
    level = np.arange(len(entries)) - np.repeat(np.cumsum(levels) - levels, levels) + 1
    held = np.zeros(size, bool)
    for place in _places(entries, level, np.array(size)):
        held[place] = True
    return np.packbits(held, bitorder="little").tobytes()


def join_filter(counts: DataFrame) -> CountFilter:
    """The filter of all counts; only its bits come to the driver, ``MAX_FILTER_BYTES`` at most."""
    parts = counts.select("segment", "bits").toArrow().to_pandas().sort_values("segment")
    sizes = np.zeros(SEGMENTS, np.int64)
    sizes[parts["segment"].to_numpy(np.int64)] = parts["bits"].map(len).to_numpy(np.int64) * 8
    return CountFilter(np.frombuffer(b"".join(parts["bits"]), np.uint8), np.cumsum(sizes) - sizes, sizes)


@dataclass(frozen=True)
class LanguageModel:
    """Probabilities of tokens from the levels of their counts.

    ``tokens`` and ``distinct`` are the number of tokens learnt and of distinct ones.  Levels
    are those of whole texts that follow each other, so an end stands before each text.
    """

    tokens: int
    distinct: int

    def _parts(self, words: np.ndarray, pairs: np.ndarray, less: int = 0) -> tuple[np.ndarray, ...]:
        """Word probability, pair probability and level of the first token of each pair."""
        middle = np.maximum(counts_of_levels() - less, 0)
        before = np.concatenate([words[-1:], words[:-1]])
        word = (middle[words] + ADDED) / (self.tokens + ADDED * (self.distinct + 1))
        return word, np.minimum(middle[pairs] / np.maximum(middle[before], 1), 1.0), before

    def log10(self, words: np.ndarray, pairs: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Log-probability of each token after the one before it.

        ``weights`` holds the weight of a pair for each level of its first token.
        """
        word, pair, before = self._parts(words, pairs)
        weight = weights[before]
        return np.log10((1 - weight) * word + weight * pair)

    def ratio_steps(self, words: np.ndarray, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Level of each first token, and how much likelier the pair makes the second one.

        The tokens are taken as counted once too often.
        """
        word, pair, before = self._parts(words, pairs, less=1)
        seen = pair > 0
        steps = np.full(len(word), _UNSEEN)
        steps[seen] = np.rint(RATIO_STEPS * np.log2(pair[seen] / word[seen]))
        return before, steps


def fit_weights(level: np.ndarray, step: np.ndarray, n: np.ndarray) -> np.ndarray:
    """The weight of pairs for each level under which ``n`` tokens of each level and step are likeliest."""
    weights = np.full(MAX_LEVEL + 1, 0.1)
    ratio = np.where(step == _UNSEEN, 0.0, 2.0 ** (step / RATIO_STEPS))
    for _ in range(30 if len(n) else 0):
        share = weights[level] * ratio
        share = share / (share + 1 - weights[level])
        weights = (np.bincount(level, n * share, len(weights)) + 0.01) / (np.bincount(level, n, len(weights)) + 1)
    return weights


def _by_text(levels: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """One byte for each token, as a binary value for each text."""
    held = levels.astype(np.uint8)
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(held)])


def _levels(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8)


def train_weights(model: LanguageModel, learnt: DataFrame) -> np.ndarray:
    """The weights of pairs from the levels of all learnt texts, copies of a text taken once."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                level, step = model.ratio_steps(_levels(batch.column(0)), _levels(batch.column(1)))
                found, n = np.unique((level.astype(np.int64) << 32) + step, return_counts=True)
                step = found.astype(np.int32).astype(np.int64)
                yield pa.RecordBatch.from_arrays([*map(pa.array, (found - step >> 32, step, n))], ["level", "step", "n"])

    texts = learnt.dropDuplicates(["text_hash"]).select("word_levels", "pair_levels")
    steps = texts.mapInArrow(measure, "level bigint, step bigint, n bigint").groupBy("level", "step").agg(F.sum("n").alias("n"))
    # A row for each level and step: some thousands, however many texts there are.
    found = steps.orderBy("level", "step").toArrow()
    return fit_weights(*(found[name].to_numpy() for name in ("level", "step", "n")))


def _frequent(words: DataFrame) -> tuple[int, np.ndarray, np.ndarray]:
    """The count from which words are broadcast, and those words with their counts, by hash."""
    power = F.floor(F.log2("n")).cast("int")
    least, room = 1 << 62, MAX_BROADCAST_WORDS
    for row in words.groupBy(power.alias("power")).count().orderBy(F.desc("power")).collect():
        room -= row["count"]
        if room < 0:
            break
        least = 1 << row["power"]
    found = words.where(F.col("n") >= least).select("gram", "n").toArrow()
    grams = found["gram"].to_numpy().view(np.uint64)
    order = np.argsort(grams)
    return least, grams[order], found["n"].to_numpy()[order]


def score_texts(documents: DataFrame, learnt_from: Column) -> DataFrame:
    """Scores of all texts under models of those where ``learnt_from`` holds.

    Columns: ``doc_id``; ``n_tokens``, words and the end; ``n_known``, tokens seen in
    training; ``train_tokens``; ``base_score`` from exact word counts with ``ADDED`` on each;
    ``score``, the model's.  Both are log10-probabilities of the whole text.  Null and empty
    texts hold their end alone.  Repeated ids are scored one by one; other columns are ignored.
    """
    spark = documents.sparkSession
    texts = documents.select(
        F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("bigint").alias("doc_id"),
        F.coalesce(learnt_from, F.lit(False)).alias("learnt"), F.xxhash64("text").alias("text_hash"), "text",
    )
    counts = computed_once(count_tokens(texts.where("learnt")))
    words = counts.select(F.inline(F.arrays_zip("grams", "n"))).toDF("gram", "n")
    train_tokens, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    model = LanguageModel(train_tokens, distinct)
    least, *known_words = _frequent(words)
    scale = float(np.log10(train_tokens + ADDED * (distinct + 1)))
    lookup = spark.sparkContext.broadcast((join_filter(counts), *known_words))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, grams, n = lookup.value
        for batch in (part for whole in batches for part in slices(whole, 4, LOOKUP_BYTES)):
            tokens, closed, bounds = text_tokens(batch.column(4))
            found, place = np.unique(tokens, return_inverse=True)
            at = np.minimum(np.searchsorted(grams, found), max(len(grams) - 1, 0))
            known = grams[at] == found if len(grams) else np.zeros(len(found), bool)
            base = np.full(len(found), np.log10(ADDED) - scale)
            base[known] = np.log10(n[at[known]] + ADDED) - scale
            pairs, pair_place = np.unique(closed, return_inverse=True)
            known_tokens = known[place]
            asked = np.concatenate([[0], np.cumsum(~known_tokens)])[bounds]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:4], pa.array(np.diff(bounds)), pa.array(sums_by_text(known_tokens.astype(np.int64), bounds)),
                 pa.array(sums_by_text(base[place], bounds)), _by_text(held.levels(found)[place], bounds),
                 _by_text(held.levels(pairs)[pair_place], bounds), _lists(tokens[~known_tokens].view(np.int64), asked)],
                names,
            )

    names = "row doc_id learnt text_hash n_tokens n_known base_score word_levels pair_levels asked".split()
    kinds = "bigint bigint boolean bigint bigint bigint double binary binary array<bigint>".split()
    found = computed_once(texts.mapInArrow(look_up, ", ".join(map(" ".join, zip(names, kinds)))))
    weights = train_weights(model, found.where("learnt"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = model.log10(_levels(batch.column(5)), _levels(batch.column(6)), weights)
            bounds = np.concatenate([[0], np.cumsum(batch.column(2).to_numpy())]).astype(np.int64)
            yield pa.RecordBatch.from_arrays([*batch.columns[:5], pa.array(sums_by_text(tokens, bounds))], scored)

    scored = "row doc_id n_tokens n_known base_score score".split()
    scores = found.select(*scored[:-1], "word_levels", "pair_levels").mapInArrow(
        score, "row bigint, doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double"
    )
    # Words too rare to be broadcast: the plain score took them as never seen.
    rare = words.where(F.col("n") < least)
    seen = found.select("row", F.explode("asked").alias("gram")).join(rare, "gram").groupBy("row").agg(
        F.count("*").alias("seen"), F.sum(F.log10((F.col("n") + ADDED) / ADDED)).alias("gain")
    )
    return scores.join(seen, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.coalesce("seen", F.lit(0))).alias("n_known"),
        F.lit(int(train_tokens)).cast("bigint").alias("train_tokens"),
        (F.col("base_score") + F.coalesce("gain", F.lit(0.0))).alias("base_score"),
        "score",
    )


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language-model scores of all documents, learnt from nine tenths of them.

    The tenth that is left out, by the checksum of the id, is flagged ``held_out``.
    """
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    scores = score_texts(corpus_table(spark, tables_dir, "documents"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])
