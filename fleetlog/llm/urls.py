"""Allow or block URLs by rules, and by boosted trees where no rule fits.

The URLs that rules decide are the labelled ones.  From a bounded sample of them
gradient-boosted trees learn to tell both verdicts apart by lexical features: lengths,
depth, digits, entropy, parameters and what is known of the host's last label.  All URLs are
then judged in one pass of SQL functions and the fitted trees.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlog.llm.tables import computed_once, corpus_table
from fleetlog.llm.words import lower_ascii

ALLOW, BLOCK = "allow", "block"


@dataclass(frozen=True)
class UrlRule:
    """A verdict for a host with its subdomains, and the start of a path: ``host/path``."""

    verdict: str
    prefix: str


#: Rules of the production crawl.
CRAWL_RULES = (
    UrlRule(ALLOW, "org/"),
    UrlRule(BLOCK, "example.org/es/"),
    UrlRule(BLOCK, "example.org/en/1"),
    UrlRule(ALLOW, "com/fr/"),
    UrlRule(BLOCK, "com/de/"),
)
#: Labelled URLs that are learnt from at most.
MAX_TRAINING_URLS = 20_000
TREES, DEPTH = 10, 4

FEATURES = (
    "url_length", "host_length", "host_labels", "path_depth", "digit_share", "entropy", "parameters", "marks",
    "suffix_seen", "suffix_blocked",
)


def split_url(url: Column) -> tuple[Column, Column]:
    """Host with A-Z in lower case, and path; both empty if null or without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, pattern, group), F.lit("")) for group in (1, 2))
    return lower_ascii(host), path


def first_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``; else null."""

    def when(rule: UrlRule) -> Column:
        domain, slash, start = rule.prefix.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + start)
        return F.when(fits, F.struct(F.lit(rule.prefix).alias("rule"), F.lit(rule.verdict).alias("verdict")))

    return F.coalesce(*map(when, sorted(rules, key=lambda rule: -len(rule.prefix))))


def _entropy(text: Column) -> Column:
    """Bits per character of the text's own character distribution."""
    characters = F.split(text, "")
    share = F.transform(
        F.array_distinct(characters), lambda c: F.size(F.filter(characters, lambda other: other == c)) / F.size(characters)
    )
    return F.aggregate(share, F.lit(0.0), lambda total, p: total - p * F.log2(p))


def _count(text: Column, pattern: str) -> Column:
    return F.length(text) - F.length(F.regexp_replace(text, pattern, ""))


def lexical_features(urls: DataFrame) -> DataFrame:
    """Adds the features of ``url``, ``host`` and ``path`` that need no statistics, and ``suffix``."""
    url = F.coalesce("url", F.lit(""))
    return urls.select(
        "*",
        F.length(url).alias("url_length"),
        F.length("host").alias("host_length"),
        _count(F.col("host"), r"\.").alias("host_labels"),
        _count(F.col("path"), "/").alias("path_depth"),
        (_count(url, "[0-9]") / F.greatest(F.length(url), F.lit(1))).alias("digit_share"),
        _entropy(url).alias("entropy"),
        _count(url, "[?&]").alias("parameters"),
        _count(url, "[-_.=%#]").alias("marks"),
        F.substring_index("host", ".", -1).alias("suffix"),
    )


def judge_urls(pages: DataFrame, rules: Sequence[UrlRule] = CRAWL_RULES) -> DataFrame:
    """One row per page: ``page_id``, ``host``, ``path``, ``rule`` and ``verdict``.

    ``rule`` is the longest that fits, else null and the trees decide.  If rules decide
    nothing, or always the same way, there is nothing to learn: other URLs are then allowed,
    or get that one verdict.  Other columns of ``pages`` are ignored.
    """
    host, path = split_url(F.col("url"))
    urls = pages.select("page_id", "url", host.alias("host"), path.alias("path"))
    urls = urls.withColumn("ruled", first_rule(F.col("host"), F.col("path"), rules))
    labelled = urls.where(F.col("ruled").isNotNull()).select("url", "host", "path", "ruled.verdict")
    sample = labelled.orderBy(F.xxhash64("url"), "url").limit(MAX_TRAINING_URLS)
    sample = computed_once(lexical_features(sample).withColumn("label", (F.col("verdict") == BLOCK).cast("double")))
    seen = [row[0] for row in sample.select("verdict").distinct().collect()]

    if len(seen) < 2:
        verdict = F.lit(seen[0] if seen else ALLOW)
        judged = urls.withColumn("guessed", verdict)
    else:
        # At most one row for each sampled URL.
        known = sample.groupBy("suffix").agg(
            F.log1p(F.count("*")).alias("suffix_seen"), ((F.sum("label") + 1) / (F.count("*") + 2)).alias("suffix_blocked")
        )
        vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features")

        def described(rows: DataFrame) -> DataFrame:
            joined = rows.join(F.broadcast(known), "suffix", "left").fillna({"suffix_seen": 0.0, "suffix_blocked": 0.5})
            return vectors.transform(joined)

        trees = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, seed=1, predictionCol="blocked").fit(described(sample))
        judged = trees.transform(described(lexical_features(urls)))
        judged = judged.withColumn("guessed", F.when(F.col("blocked") == 1, BLOCK).otherwise(ALLOW))
    return judged.select(
        "page_id", "host", "path", F.col("ruled.rule").alias("rule"), F.coalesce("ruled.verdict", "guessed").alias("verdict")
    )


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The verdict of the crawl's rules and trees on every page."""
    return judge_urls(corpus_table(spark, tables_dir, "pages"))
