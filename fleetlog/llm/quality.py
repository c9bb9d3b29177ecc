"""Quality rules for texts: repetition, and divergence from the language's usual text.

Two histograms of a text are compared with those of its language by Jensen-Shannon
distance: its characters by class, and its words by how many are each of the language's
commonest words.  The language's histograms are the means over all its texts.  Short texts
have ragged histograms, so each comparison waits for a least number of words.

Everything is computed by SQL functions on whole texts, without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlog.llm.tables import corpus_table
from fleetlog.llm.words import WHITE_SPACE

#: The commonest words of each language, which the histogram counts one by one.
COMMON_WORDS = {
    "de": ["der", "die", "und", "in", "den", "von", "zu", "das", "mit", "sich", "des", "auf"],
    "en": ["the", "of", "and", "to", "in", "a", "is", "that", "it", "for", "was", "on"],
    "es": ["de", "la", "que", "el", "en", "y", "a", "los", "se", "del", "las", "un"],
    "fr": ["de", "la", "le", "et", "les", "des", "en", "un", "du", "une", "que", "est"],
}
#: Character classes beside letters and all others.
CHARACTER_CLASSES = {"digits": r"\p{N}+", "spaces": r"[ \t-\r]+", "stops": r"[.,;:!?'\"()-]+"}
SYMBOLS = r"[#*$%&|<>]+"

MIN_WORDS = 50
#: Largest share of words in repeated windows of three words, in percent.
MAX_REPEATED = 50
#: Words from which each histogram is judged, and the largest distance that is kept.
CHARACTERS_FROM, CHARACTERS_MOST = 50, 0.25
COMMON_FROM, COMMON_MOST = 100, 0.27


def _sum(values: Column | str) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, x: total + x)


def _shares(counts: str) -> Column:
    """The counts divided by their sum; null if that is 0."""
    total = _sum(counts)
    return F.when(total > 0, F.transform(counts, lambda x: x / total))


def jensen_shannon(p: Column, q: list[float]) -> Column:
    """Jensen-Shannon distance of two histograms of shares, from 0 to 1; null if ``p`` is."""
    other = F.array(*map(F.lit, q))

    def part(a: Column, b: Column) -> Column:
        return F.when(a > 0, a * F.log2(2 * a / (a + b))).otherwise(0.0)

    both = F.zip_with(p, other, lambda a, b: (part(a, b) + part(b, a)) / 2)
    return F.sqrt(F.greatest(_sum(both), F.when(p.isNotNull(), 0.0)))


def _times(word: str) -> Column:
    return F.size(F.filter("common", lambda other: other == word))


def measure(documents: DataFrame) -> DataFrame:
    """What the rules need to know of each document; its own columns are in ``document``.

    Further columns: ``n_words``; ``word_chars``, code points in words; ``n_symbols``;
    ``n_dup_lines``, lines with a word that equal an earlier line; ``n_repeat_words``, words in
    a window of three words that is found twice or more; ``characters`` and ``common``, the
    histograms as shares.  A null text counts as empty.  ``common`` is null for a language
    without a word list; ``row``, a number of its own.
    """
    # Each step names what the next one reads again and again, or Spark would work it out
    # anew for every word.
    text = F.coalesce("text", F.lit(""))
    words = F.filter(F.split(text, WHITE_SPACE), lambda word: word != "")
    steps = documents.select(F.struct("*").alias("document"), text.alias("text"), "lang", words.alias("words"))

    def window(word: Column, at: Column) -> Column:
        return F.struct(F.xxhash64(word, F.get("words", at + 1), F.get("words", at + 2)).alias("hash"), at.alias("at"))

    windows = F.sort_array(F.transform(F.slice("words", 1, F.greatest(F.size("words") - 2, F.lit(0))), window))
    listed = sorted({word for words in COMMON_WORDS.values() for word in words})
    common = F.filter(F.transform("words", F.lower), lambda word: word.isin(listed))
    steps = steps.select("*", windows.alias("windows"), common.alias("common"))

    def repeated(window: Column, at: Column) -> Column:
        before = F.when(at > 0, F.get("windows", at - 1)["hash"] == window["hash"])
        after = F.get("windows", at + 1)["hash"] == window["hash"]
        return F.coalesce(before, F.lit(False)) | F.coalesce(after, F.lit(False))

    places = F.sort_array(F.transform(F.filter("windows", repeated), lambda window: window["at"]))
    counts = [F.when(F.col("lang") == lang, F.array(*map(_times, words))) for lang, words in COMMON_WORDS.items()]
    # Most characters are letters: the other classes are looked for in what is left.
    rest = F.regexp_replace("text", r"\p{L}+", "")
    steps = steps.select("*", places.alias("places"), F.coalesce(*counts).alias("counts"), rest.alias("rest"))

    def found(pattern: str) -> Column:
        return F.length("rest") - F.length(F.regexp_replace("rest", pattern, ""))

    covered = F.transform("places", lambda place, at: F.least(F.lit(3), F.get("places", at + 1) - place))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^ \t-\r]"))
    others = F.array(*map(found, CHARACTER_CLASSES.values()))
    common = F.concat("counts", F.array(F.size("words") - _sum("counts"))).cast("array<double>")
    steps = steps.select("*", lines.alias("lines"), others.alias("others"), common.alias("in_list"))

    length = F.length("text")
    letters, unknown = length - F.length("rest"), F.length("rest") - _sum("others")
    steps = steps.select("*", F.concat(F.array(letters, unknown), "others").cast("array<double>").alias("in_class"))
    return steps.select(
        "document",
        F.size("words").cast("bigint").alias("n_words"),
        (length - F.get("others", F.lit(list(CHARACTER_CLASSES).index("spaces")))).cast("bigint").alias("word_chars"),
        found(SYMBOLS).cast("bigint").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
        _sum(covered).cast("bigint").alias("n_repeat_words"),
        _shares("in_class").alias("characters"),
        _shares("in_list").alias("common"),
        F.monotonically_increasing_id().alias("row"),
    )


@dataclass(frozen=True)
class LanguageReference:
    """Mean histograms of a language's texts."""

    characters: list[float]
    common: list[float]


def language_references(measured: DataFrame) -> dict[str, LanguageReference]:
    """References from all texts long enough to be judged, one row per listed language."""

    def mean(name: str, size: int) -> Column:
        return F.array(*(F.avg(F.get(F.col(name), F.lit(i))) for i in range(size))).alias(name)

    lang = F.col("document.lang")
    long = measured.where(lang.isin(list(COMMON_WORDS)) & (F.col("n_words") >= COMMON_FROM))
    bins = len(next(iter(COMMON_WORDS.values()))) + 1
    rows = long.groupBy(lang.alias("lang")).agg(mean("characters", len(CHARACTER_CLASSES) + 2), mean("common", bins))
    return {row["lang"]: LanguageReference(row["characters"], row["common"]) for row in rows.collect()}


def judge(measured: DataFrame, references: dict[str, LanguageReference]) -> DataFrame:
    """Adds ``base_failed``, both distances and ``kept`` to measured documents.

    A text fails the base rules if it is too short or repeats itself.  A distance is null,
    and does not count against the text, if the language has no reference.
    """

    def distance(name: str) -> Column:
        found = [
            F.when(F.col("document.lang") == lang, jensen_shannon(F.col(name), getattr(reference, name)))
            for lang, reference in references.items()
        ]
        return F.coalesce(*found, F.lit(None).cast("double"))

    n_words = F.col("n_words")
    judged = measured.select(
        "*",
        ((n_words < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * n_words)).alias("base_failed"),
        distance("characters").alias("character_distance"),
        distance("common").alias("common_distance"),
    )
    odd = (n_words >= CHARACTERS_FROM) & (F.col("character_distance") > CHARACTERS_MOST)
    odd = F.coalesce(odd, F.lit(False)) | F.coalesce(
        (n_words >= COMMON_FROM) & (F.col("common_distance") > COMMON_MOST), F.lit(False)
    )
    return judged.withColumn("kept", ~F.col("base_failed") & ~odd)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, distances and verdict of every document."""
    measured = measure(corpus_table(spark, tables_dir, "documents").select("doc_id", "text", "lang"))
    judged = judge(measured, language_references(measured))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select(
        "document.doc_id", *counts, "base_failed", "kept",
        "character_distance", "common_distance",
    )


def drop_poor(documents: DataFrame) -> DataFrame:
    """The documents that pass all rules, with all their columns."""
    measured = measure(documents)
    judged = judge(measured, language_references(measured))
    # Asking for the row keeps the filter above the steps of ``measure``.  Below them it would
    # hold all of their expressions at once, each worked out again for every word.
    return judged.where(F.col("kept") & (F.col("row") >= 0)).select("document.*")
