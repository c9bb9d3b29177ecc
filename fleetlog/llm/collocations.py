"""Word phrases that occur more often together than their parts suggest.

Frequent phrases are mined length by length.  A relation of occurrences, sorted by piece and
position, is joined with itself where one phrase starts a word after another: both together are a
phrase one word longer.  Its phrases are counted over the whole corpus, occurrences of rare ones
are left out, and the next length extends what remains.

Most phrases are rare.  Their text is never built or sent: longer phrases are first counted by a
number that few others share, and only those whose number is common are then counted by text.

The relation is stored in blocks, each a run of texts of one language.  A block's rows lie in
order, so the merge join compares neighbours, and only counts move between machines.  Frequent
phrases reach the blocks as a filter of bounded size: it may let rare ones through, which costs
work and changes no count.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlog.llm.tables import computed_once, corpus_table
from fleetlog.llm.tokens import slices

#: Words of the longest phrase.
LONGEST = 4
#: Occurrences of the rarest phrase.
RAREST = 30
#: A phrase is dropped if a longer one around it has this share of its occurrences, in percent.
COVERED = 80
SCALE = 2_000_000
#: Phrases reported for each language.
TOP = 2000
#: Size of the filter for frequent phrases, in bits as a power of two (64 MB at most), and bits for each.
LEAST_BITS, MOST_BITS, BITS_EACH = 20, 29, 16
#: Bits of the filter that one task packs.
SEGMENT = 1 << 20
#: Longer phrases are first counted in this many buckets.  Phrases that share one are told apart later.
BUCKETS = 1 << 40
#: Text of a block, in bytes.
BLOCK_BYTES = 6 << 20

#: No UTF-8 text holds this byte.  It marks the end of a piece.
END = b"\xff"
_PIECES = bytes.maketrans(b".,;:!?\n\x0b\x0c\r", END * 10)
_SEED = 42  # Spark's own for this hash


# ---------------------------------------------------------------- occurrences


@dataclass(frozen=True)
class Occurrences:
    """Phrases of one length by the place of their first word, in order.

    ``at`` has for each place the phrase that starts there as a row of ``phrases``, or -1: places at the
    end of a piece hold none, nor do those whose phrase was left out.
    """

    at: np.ndarray
    phrases: pa.Array

    @staticmethod
    def of_words(texts: pa.Array) -> Occurrences:
        """The words of all pieces; only A-Z are lower-cased."""
        lists = (text.lower().translate(_PIECES).replace(END, b" \xff ").split() for text in texts.cast(pa.large_binary()).to_pylist() if text)
        coded = pa.array(chain.from_iterable([*words, END] for words in lists), pa.large_binary()).dictionary_encode()
        words = coded.dictionary
        real = pc.not_equal(words, pa.scalar(END, pa.large_binary())).to_numpy(zero_copy_only=False)
        rows = np.where(real, np.cumsum(real) - 1, -1)
        words = words.filter(pa.array(real)).cast(pa.large_string())
        return Occurrences(rows[coded.indices.to_numpy()].astype(np.int32), words)

    def hashes(self, lang: str) -> np.ndarray:
        """Spark's ``xxhash64`` of the language and each phrase."""
        seed = xxhash.xxh64_intdigest(lang.encode(), _SEED)
        phrases = self.phrases.cast(pa.large_binary()).to_pylist()
        return np.fromiter((xxhash.xxh64_intdigest(phrase, seed) for phrase in phrases), np.uint64, len(phrases))

    def only(self, lang: str, frequent: np.ndarray) -> Occurrences:
        """Without the occurrences of phrases that the filter does not know in this language."""
        keep = _known(self.hashes(lang), frequent)
        return Occurrences(_renumbered(self.at, keep), self.phrases.filter(pa.array(keep)))

    def pairs(self, lang: str) -> Pairs:
        """Each phrase with the one that starts at the next place."""
        first, second = self.at[:-1], self.at[1:]
        places = np.flatnonzero((first >= 0) & (second >= 0))
        pairs, found = np.unique(first[places].astype(np.int64) << 32 | second[places], return_inverse=True)
        at = np.full(len(first), -1, np.int32)
        at[places] = found
        first, second, hashes = pairs >> 32, pairs & 0xFFFFFFFF, self.hashes(lang)
        mixed = hashes[first] * np.uint64(0x9E3779B97F4A7C15) + hashes[second]
        mixed = (mixed ^ mixed >> np.uint64(32)) * np.uint64(0x9E3779B97F4A7C15)
        return Pairs(self.phrases, at, first, second, mixed >> np.uint64(24))

    def packed(self) -> bytes:
        """One row for each place in Arrow's compressed form."""
        rows = pa.DictionaryArray.from_arrays(pa.array(self.at, mask=self.at < 0), self.phrases)
        batch = pa.record_batch({"phrase": rows})
        out = pa.BufferOutputStream()
        with pa.ipc.new_stream(out, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
            stream.write_batch(batch)
        return out.getvalue().to_pybytes()

    @staticmethod
    def unpacked(data: pa.Buffer) -> Occurrences:
        rows = pa.ipc.open_stream(data).read_next_batch().column(0)
        return Occurrences(rows.indices.fill_null(-1).to_numpy(zero_copy_only=False), rows.dictionary)


@dataclass(frozen=True)
class Pairs:
    """Phrases one word longer than ``phrases``, as the rows there of their first and last words.

    ``at`` is as for :class:`Occurrences`, and ``buckets`` has a number below ``BUCKETS`` for each pair.
    """

    phrases: pa.Array
    at: np.ndarray
    first: np.ndarray
    second: np.ndarray
    buckets: np.ndarray

    def joined(self, common: np.ndarray) -> Occurrences:
        """The phrases whose bucket the filter knows."""
        keep = _known(self.buckets, common)
        last = pc.replace_substring_regex(self.phrases, "(?s)^.* ", "").take(pa.array(self.second[keep]))
        first = self.phrases.take(pa.array(self.first[keep]))
        return Occurrences(_renumbered(self.at, keep), pc.binary_join_element_wise(first, last, pa.scalar(" ", pa.large_string())))


def _known(numbers: np.ndarray, bits: np.ndarray) -> np.ndarray:
    places = numbers & np.uint64(len(bits) * 8 - 1)
    return bits[places >> np.uint64(3)] >> (places & np.uint64(7)).astype(np.uint8) & 1 == 1


def _renumbered(at: np.ndarray, keep: np.ndarray) -> np.ndarray:
    """Places of the kept rows by their new numbers; -1 for the others."""
    return np.append(np.where(keep, np.cumsum(keep) - 1, -1), -1)[at].astype(np.int32)


def _counts(at: np.ndarray, size: int) -> np.ndarray:
    return np.bincount(at[at >= 0], minlength=size)


# ---------------------------------------------------------------- over the corpus

RELATION = "lang string, occurrences binary"
COUNTS = "lang string, phrase string, n bigint"

Blocks = Iterator[tuple[str, Occurrences]]


def _word_blocks(batches: Iterator[pa.RecordBatch]) -> Blocks:
    for batch in batches:
        for part in slices(batch, 1, BLOCK_BYTES):
            for lang in pc.unique(part.column(0)).to_pylist():
                yield lang, Occurrences.of_words(part.column(1).filter(pc.equal(part.column(0), lang)))


def _stored_blocks(batches: Iterator[pa.RecordBatch]) -> Blocks:
    for batch in batches:
        for i in range(batch.num_rows):
            yield batch.column(0)[i].as_py(), Occurrences.unpacked(batch.column(1)[i].as_buffer())


def _relation(blocks: Blocks) -> Iterator[pa.RecordBatch]:
    for lang, found in blocks:
        yield pa.RecordBatch.from_arrays([pa.array([lang]), pa.array([found.packed()], pa.binary())], ["lang", "occurrences"])


def count_phrases(source: DataFrame, blocks: Callable[[Iterator[pa.RecordBatch]], Blocks]) -> DataFrame:
    """How often each phrase of the blocks occurs in each language: ``lang``, ``phrase`` and ``n``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, found in blocks(batches):
            columns = [pa.repeat(lang, len(found.phrases)), found.phrases.cast(pa.string()), pa.array(_counts(found.at, len(found.phrases)))]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "phrase", "n"])

    return source.mapInArrow(count, COUNTS).groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def common_buckets(relation: DataFrame, rarest: int) -> DataFrame:
    """The buckets in which phrases one word longer occur ``rarest`` times and more."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, found in _stored_blocks(batches):
            pairs = found.pairs(lang)
            columns = [pa.array(pairs.buckets.astype(np.int64)), pa.array(_counts(pairs.at, len(pairs.buckets)))]
            yield pa.RecordBatch.from_arrays(columns, ["bucket", "n"])

    counts = relation.mapInArrow(count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n"))
    return computed_once(counts.where(F.col("n") >= rarest).select("bucket"))


def number_filter(numbers: DataFrame) -> np.ndarray:
    """Bits by the only column of ``numbers``, eight to a number; at most ``2 ** MOST_BITS``."""
    bits = 1 << min(MOST_BITS, max(LEAST_BITS, (numbers.count() * BITS_EACH).bit_length()))
    place = F.col(numbers.columns[0]).bitwiseAND(F.lit(bits - 1))
    places = numbers.select(F.shiftright(place, 20).alias("segment"), place.bitwiseAND(F.lit(SEGMENT - 1)).alias("bit")).distinct()

    def pack(table: pa.Table) -> pa.Table:
        found = np.zeros(SEGMENT, np.uint8)
        found[table["bit"].to_numpy()] = 1
        return pa.table({"segment": table["segment"][:1], "bits": [np.packbits(found, bitorder="little").tobytes()]})

    packed = np.zeros((bits // SEGMENT, SEGMENT // 8), np.uint8)
    found = places.groupBy("segment").applyInArrow(pack, "segment bigint, bits binary").toArrow()
    for segment, data in zip(found["segment"].to_pylist(), found["bits"].to_pylist()):
        packed[segment] = np.frombuffer(data, np.uint8)
    return packed.ravel()


def frequent_words(texts: DataFrame, frequent: DataFrame) -> DataFrame:
    """The stored relation of the texts' frequent words."""
    known = texts.sparkSession.sparkContext.broadcast(number_filter(frequent.select(F.xxhash64("lang", "phrase"))))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _relation((lang, found.only(lang, known.value)) for lang, found in _word_blocks(batches))

    return computed_once(texts.mapInArrow(keep, RELATION))


def longer_phrases(relation: DataFrame, rarest: int) -> DataFrame:
    """The relation of phrases one word longer, without nearly all that occur less than ``rarest`` times."""
    common = relation.sparkSession.sparkContext.broadcast(number_filter(common_buckets(relation, rarest)))

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _relation((lang, found.pairs(lang).joined(common.value)) for lang, found in _stored_blocks(batches))

    return relation.mapInArrow(join, RELATION)


def mine_phrases(documents: DataFrame, rarest: int = RAREST) -> tuple[DataFrame, DataFrame]:
    """Frequent phrases, and how many words each language has.

    ``documents`` has ``lang`` (null counts as ``und``) and ``text`` (null has no words).  The first result
    has ``lang``, ``phrase``, its number of ``words`` and ``n``, for phrases of up to ``LONGEST`` words
    that occur ``rarest`` times in the language and more; the second ``lang`` and ``n``.
    """
    texts = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")

    def frequent(counts: DataFrame, words: int) -> DataFrame:
        return computed_once(counts.where(F.col("n") >= rarest).select("lang", "phrase", F.lit(words).alias("words"), "n"))

    counts = computed_once(count_phrases(texts, _word_blocks))
    totals = computed_once(counts.groupBy("lang").agg(F.sum("n").alias("n")))
    found = [frequent(counts, 1)]
    relation = frequent_words(texts, found[0])
    for words in range(2, LONGEST + 1):
        relation = longer_phrases(relation, rarest)
        if words < LONGEST:
            relation = computed_once(relation)  # read by this count and twice by the next length
        found.append(frequent(count_phrases(relation, _stored_blocks), words))
    phrases = found[0]
    for longer in found[1:]:
        phrases = phrases.unionByName(longer)
    return phrases, totals


# ---------------------------------------------------------------- collocations


def _exact(name: str) -> F.Column:
    return F.col(name).cast("decimal(20,0)")


def score_phrases(phrases: DataFrame) -> DataFrame:
    """Phrases of two words and more with the cut that binds them least.

    A cut's ``score`` is ``SCALE * a / (l + r)``, rounded down: ``a`` counts the phrase, ``l`` and ``r`` its
    two parts.  The lowest score counts, of equal ones the first cut.
    """
    longer = phrases.where("words > 1").select("lang", "phrase", "words", F.col("n").alias("a"), F.split("phrase", " ").alias("w"))
    cuts = longer.select("lang", "phrase", "words", "a", "w", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    cuts = cuts.select(
        "lang", "phrase", "words", "a", "k",
        F.array_join(F.slice("w", 1, F.col("k")), " ").alias("first"),
        F.array_join(F.slice("w", F.col("k") + 1, F.col("words") - F.col("k")), " ").alias("rest"),
    )
    for part, name in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(phrases.select("lang", F.col("phrase").alias(part), F.col("n").alias(name)), ["lang", part])
    cuts = cuts.withColumn("score", F.expr(f"CAST(a AS DECIMAL(20,0)) * {SCALE} DIV (CAST(l AS DECIMAL(20,0)) + r)"))
    weakest = F.min(F.struct("score", "k", "l", "r")).alias("cut")
    return cuts.groupBy("lang", "phrase", "words", "a").agg(weakest).select("lang", "phrase", "words", "a", "cut.l", "cut.r", "cut.score")


def drop_covered(scored: DataFrame, phrases: DataFrame) -> DataFrame:
    """Without phrases that mostly occur inside one longer phrase."""
    longer = phrases.where("words > 2").select("lang", "words", "n", F.split("phrase", " ").alias("w"))
    inner = longer.select("lang", "words", "n", "w", F.explode(F.sequence(F.lit(2), F.col("words") - 1)).alias("size"))
    inner = inner.select("lang", "n", "w", "size", F.explode(F.sequence(F.lit(1), F.col("words") - F.col("size") + 1)).alias("start"))
    inner = inner.select("lang", "n", F.array_join(F.slice("w", F.col("start"), F.col("size")), " ").alias("phrase"))
    around = inner.groupBy("lang", "phrase").agg(F.max("n").alias("around"))
    covered = F.coalesce(_exact("around") * 100 >= _exact("a") * COVERED, F.lit(False))
    return scored.join(around, ["lang", "phrase"], "left").where(~covered).drop("around")


def collocations(documents: DataFrame, rarest: int = RAREST, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each language whose words belong together most.

    Columns: ``lang``, ``rank``, ``phrase``, its counts ``a``, ``l`` and ``r`` (see :func:`score_phrases`),
    the language's words ``n``, and ``score``.  Ties go to the more common phrase, then to UTF-8 order.
    """
    phrases, totals = mine_phrases(documents, rarest)
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = drop_covered(score_phrases(phrases), phrases).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrases of all documents, by language."""
    return collocations(corpus_table(spark, tables_dir, "documents"))
