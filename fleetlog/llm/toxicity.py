"""Toxicity scores from two character models with shared backoff, and from whole words.

One interpolated Kneser-Ney model is learnt per class over the characters of
words: the next character given up to ``ORDER - 1`` characters before it in the
word.  Both classes back off to the same lower-order continuation counts, so an
expression that neither class has seen often says nothing about either.  A text's
evidence is the difference of its two log-likelihoods per word, where a word counts
only as far as one class makes it ``exp(MARGIN)`` times likelier than the other: the
many small differences of ordinary words would else add up to more than an insult.

Whole words are the level above the characters: each class counts in how many texts a word
stands, and both back off to the counts of the two together.  The character models also judge
words that were never seen.  A logistic curve fitted on labelled texts outside the models'
training part turns both kinds of evidence into a score.

The models are fitted on a bounded sample of the labelled texts, so they can be sent to every
executor.  Scoring is one pass over the texts without a shuffle, a bounded piece at a time.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field, replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlog.llm.tables import computed_once, corpus_table
from fleetlog.llm.tokens import slices
from fleetlog.llm.words import WHITE_SPACE, encode_words, lower_ascii, split_words, sums_by_text

#: Characters of the longest n-gram.
ORDER = 6
#: Shorter n-grams whose continuation counts both classes share.
SHARED_ORDERS = (4, 2)
#: Subtracted from each count and given to the lower order.
DISCOUNT = 0.75
#: Log-likelihood differences up to this count as none.  Chosen by cross-validation on training texts.
MARGIN = 3.0
#: Labelled texts of each class that are used for about: by the character models, and to count words.
MAX_TEXTS_PER_CLASS = 2500
MAX_WORD_TEXTS_PER_CLASS = 10_000
#: One of so many labelled texts fits the logistic curve, the others the models.
CURVE_SHARE = 4
#: Text that is scored at once, in bytes.
SLICE_BYTES = 2 << 20

_MIX = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class ToxicityModel:
    """Evidence of n-grams and of contexts whose n-gram is new, sorted by hash.

    ``words`` has the telling words and ``words_evidence`` what they tell.  The curve has one slope
    for the evidence of characters and one for that of words.
    """

    grams: np.ndarray
    gram_evidence: np.ndarray
    contexts: np.ndarray
    context_evidence: np.ndarray
    words: pa.Array = field(default_factory=lambda: pa.array([], pa.large_binary()))
    words_evidence: np.ndarray = field(default_factory=lambda: np.empty(0))
    slopes: tuple[float, float] = (1.0, 1.0)
    offset: float = 0.0


def _characters(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all words, each with an end mark, and each one's place in its word."""
    points = np.frombuffer("\n".join([*words, ""]).encode("utf-32-le", "surrogatepass"), np.uint32)
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
    places = np.arange(len(points)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    return points.astype(np.uint64) + np.uint64(1), places


def _hashes(points: np.ndarray, places: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of the n-gram that ends at each character, and of its context."""
    context = np.full(len(points), order, np.uint64)
    for back in range(1, order):
        earlier = np.zeros_like(points)
        earlier[back:] = points[:-back]
        earlier[places < back] = 0
        context = (context ^ earlier) * _MIX
        context ^= context >> np.uint64(29)
    gram = (context ^ (points << np.uint64(32))) * _MIX
    return gram ^ (gram >> np.uint64(31)), context


def _shared_probability(points: np.ndarray, places: np.ndarray, grams: np.ndarray) -> np.ndarray:
    """Next-character probability from the continuation counts of both classes together."""
    probability = np.full(len(points), 1 / max(1, len(np.unique(points))))
    kinds = np.unique(grams, return_index=True)[1]
    for order in sorted(SHARED_ORDERS):
        gram, context = _hashes(points, places, order)
        found, continuations = np.unique(gram[kinds], return_counts=True)
        contexts, inverse, totals = np.unique(context[kinds], return_inverse=True, return_counts=True)
        followers = np.bincount(inverse[np.unique(gram[kinds], return_index=True)[1]], minlength=len(contexts))
        at = np.searchsorted(contexts, context)
        own = continuations[np.searchsorted(found, gram)] - DISCOUNT
        probability = (own + DISCOUNT * followers[at] * probability) / totals[at]
    return probability


def fit_models(counts: pd.DataFrame) -> ToxicityModel:
    """Models from word counts: columns ``word``, ``toxic`` (0 or 1) and ``n``, the texts that hold it."""
    if counts.empty:
        nothing = np.empty(0, np.uint64)
        return ToxicityModel(nothing, np.empty(0, np.float32), nothing, np.empty(0, np.float32))
    table = counts.pivot_table(index="word", columns="toxic", values="n", aggfunc="sum", fill_value=0)
    table = table.reindex(columns=[0, 1], fill_value=0)
    words = table.index.to_list()
    points, places = _characters(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
    grams, contexts = _hashes(points, places, ORDER)
    shared = _shared_probability(points, places, grams)
    gram_keys, first, gram_of = np.unique(grams, return_index=True, return_inverse=True)
    context_keys, context_of = np.unique(contexts, return_inverse=True)
    evidence, fallback = np.zeros(len(gram_keys)), np.zeros(len(context_keys))
    for toxic, sign in ((0, -1), (1, 1)):
        weights = np.repeat(table[toxic].to_numpy(np.float64), lengths)
        n_gram = np.bincount(gram_of, weights)
        n_context = np.bincount(context_of, weights)
        followers = np.bincount(context_of[first], n_gram > 0, minlength=len(context_keys))
        left = np.where(n_context > 0, DISCOUNT * followers / np.maximum(n_context, 1), 1.0)
        own = np.maximum(n_gram - DISCOUNT, 0) / np.maximum(n_context, 1)[context_of[first]]
        evidence += sign * np.log(own + left[context_of[first]] * shared[first])
        fallback += sign * np.log(left)
    return ToxicityModel(gram_keys, evidence.astype(np.float32), context_keys, fallback.astype(np.float32))


def _lookup(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, otherwise: np.ndarray | float) -> np.ndarray:
    if not len(keys):
        return np.broadcast_to(np.float64(otherwise), wanted.shape)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], otherwise)


def word_evidence(model: ToxicityModel, words: list[str]) -> np.ndarray:
    """Log-likelihood of each word under the toxic model less that under the ordinary one,
    shrunk by the margin."""
    if not words:
        return np.empty(0)
    points, places = _characters(words)
    grams, contexts = _hashes(points, places, ORDER)
    kinds, inverse = np.unique(grams, return_inverse=True)
    first = np.empty(len(kinds), np.int64)
    first[inverse] = np.arange(len(grams))
    new = _lookup(model.contexts, model.context_evidence, contexts[first], 0.0)
    values = _lookup(model.grams, model.gram_evidence, kinds, new)[inverse]
    evidence = np.add.reduceat(values, np.flatnonzero(places == 0))
    return np.sign(evidence) * np.maximum(np.abs(evidence) - MARGIN, 0)


def text_evidence(model: ToxicityModel, texts: pa.Array) -> np.ndarray:
    """Evidence per word of each text, from characters and from whole words; 0 without words."""
    parts = [_part_evidence(model, part.column(0)) for part in slices(pa.record_batch([texts], ["text"]), 0, SLICE_BYTES)]
    return np.concatenate([np.empty((0, 2)), *parts])


def _part_evidence(model: ToxicityModel, texts: pa.Array) -> np.ndarray:
    words, bounds = split_words(texts)
    codes, distinct = encode_words(words)
    characters = word_evidence(model, [word.decode() for word in distinct.to_pylist()])
    at = pc.fill_null(pc.index_in(distinct, value_set=model.words), len(model.words)).to_numpy()
    whole = np.append(model.words_evidence, 0.0)[at]
    sums = [sums_by_text(values[codes], bounds) for values in (characters, whole)]
    return np.column_stack(sums) / np.maximum(np.diff(bounds), 1)[:, None]


def fit_curve(evidence: np.ndarray, toxic: np.ndarray) -> tuple[tuple[float, ...], float]:
    """Slopes and offset of a logistic curve, by Newton steps with a weak prior.

    ``evidence`` has one column for each slope.  Both classes weigh the same, so a score of
    0.5 is where they are equally likely.
    """
    if len(np.unique(toxic)) < 2:
        return (1.0,) * evidence.shape[1], -1.0
    scale = np.std(evidence, axis=0)
    scale[scale == 0] = 1.0
    rows = np.column_stack([evidence / scale, np.ones(len(evidence))])
    weight = np.where(toxic == 1, 0.5 / np.mean(toxic == 1), 0.5 / np.mean(toxic == 0))
    found = np.zeros(rows.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(rows @ found, -30, 30)))
        slope = rows.T @ (weight * (toxic - p)) - 0.01 * found
        bend = (rows * (weight * p * (1 - p))[:, None]).T @ rows + 0.01 * np.eye(len(found))
        step = np.linalg.solve(bend, slope)
        found = found + np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-6:
            break
    return tuple((found[:-1] / scale).tolist()), float(found[-1])


def sample_labelled(labels: DataFrame, most: int = MAX_WORD_TEXTS_PER_CLASS, characters: int = MAX_TEXTS_PER_CLASS) -> DataFrame:
    """About ``most`` labelled texts of each class, the same ones on every run.

    Columns: ``doc_id``, ``toxic``, and ``for_characters``, which holds for about ``characters`` of
    each class.  A text that is labelled twice counts as toxic if either label says so.  Null
    labels and ids are left out.
    """
    known = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull())
    known = computed_once(known.groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic")))
    sizes = known.groupBy("toxic").agg(F.count("*").alias("size"))  # one row for each class
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / (1 << 30) * F.col("size")
    chosen = known.join(F.broadcast(sizes), "toxic").where(place < most)
    return chosen.select("doc_id", "toxic", (place < characters).alias("for_characters"))


def telling_words(counts: DataFrame) -> tuple[pa.Array, np.ndarray]:
    """Words that one class makes much likelier, and their evidence beyond the margin.

    ``counts`` has ``word``, and how many ``ordinary`` and ``toxic`` texts hold it.  With texts of one
    class only there are none.
    """
    classes = ("toxic", "ordinary")
    sums = counts.agg(*[F.sum(c).alias(c) for c in classes], *[F.count_if(F.col(c) > 0).alias(f"kinds_{c}") for c in classes]).first()
    if not all(sums[c] for c in classes):
        return pa.array([], pa.large_binary()), np.empty(0)
    shared = (F.col("toxic") + F.col("ordinary")) / F.lit(sums["toxic"] + sums["ordinary"])
    likely = {
        c: (F.greatest(F.col(c) - DISCOUNT, F.lit(0.0)) + F.lit(DISCOUNT * sums[f"kinds_{c}"]) * shared) / F.lit(sums[c]) for c in classes
    }
    found = counts.select("word", F.log(likely["toxic"] / likely["ordinary"]).alias("evidence")).where(F.abs("evidence") > MARGIN)
    rows = found.orderBy("word").toArrow()
    evidence = rows["evidence"].to_numpy()
    return rows["word"].combine_chunks().cast(pa.large_binary()), evidence - np.sign(evidence) * MARGIN


def train_toxicity(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit the models and the curve on labelled texts.

    ``documents`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and ``toxic``.  Of the sample
    only the character models' word counts and the telling words come to the driver.  With labels
    of one class only, every score says "ordinary".
    """
    # About ``2 * MAX_WORD_TEXTS_PER_CLASS`` rows; the labels of the sample are as few.
    sample = computed_once(documents.select("doc_id", "text").join(F.broadcast(sample_labelled(labels)), "doc_id"))
    for_curve = F.pmod(F.xxhash64("doc_id", F.lit("curve")), F.lit(CURVE_SHARE)) == 0
    words = F.array_distinct(F.split(lower_ascii(F.col("text")), WHITE_SPACE))
    toxic, for_characters = F.col("toxic") == 1, F.col("for_characters")
    counts = computed_once(
        sample.where(~for_curve)
        .select("toxic", "for_characters", F.explode(words).alias("word"))
        .where(F.col("word") != "")
        .groupBy("word")
        .agg(
            F.count_if(~toxic).alias("ordinary"),
            F.count_if(toxic).alias("toxic"),
            F.count_if(~toxic & for_characters).alias("0"),
            F.count_if(toxic & for_characters).alias("1"),
        )
    )
    by_class = counts.unpivot("word", ["0", "1"], "class", "n").where("n > 0")
    by_class = by_class.select("word", F.col("class").cast("int").alias("toxic"), "n")
    known, known_evidence = telling_words(counts)
    model = replace(fit_models(by_class.toArrow().to_pandas()), words=known, words_evidence=known_evidence)
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("array<double>")
    def evidence(texts: pa.Array) -> pa.Array:
        return pa.array(list(text_evidence(shared.value, texts)), pa.list_(pa.float64()))

    held = sample.where(for_curve).select("toxic", evidence("text").alias("evidence"))
    held = held.orderBy("evidence", "toxic").toArrow().to_pandas()
    slopes, offset = fit_curve(np.array(held["evidence"].to_list()).reshape(-1, 2), held["toxic"].to_numpy())
    return replace(model, slopes=slopes, offset=offset)


def toxicity_column(spark: SparkSession, model: ToxicityModel) -> Callable[[Column], Column]:
    """A function from a text to a score in 0 to 1; 0.5 and more means toxic.

    Null and empty texts have no evidence and get the score that the curve gives to none.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        model = shared.value
        with np.errstate(over="ignore"):
            return pa.array(1 / (1 + np.exp(-(text_evidence(model, texts) @ np.array(model.slopes) + model.offset))))

    return score


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from four fifths of the labelled ones.

    The fifth that is left out, by the checksum of the id, is flagged ``held_out`` so
    that the scores can be judged on it.
    """
    documents = corpus_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = train_toxicity(documents, corpus_table(spark, tables_dir, "labels").where(~held_out))
    score = toxicity_column(spark, model)(F.col("text"))
    scored = documents.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def drop_toxic(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that are not toxic, with all their columns; learns from every label."""
    model = train_toxicity(documents, labels)
    return documents.where(toxicity_column(documents.sparkSession, model)(F.col("text")) < 0.5)
