"""Texts that are a known licence as a whole, however it is set.

Case, punctuation, line breaks, copyright lines, the heading, list marks and equivalent
spellings are evened out, and a digest of what is left is looked up among those of the known
licences.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: The licence texts that come with the library, one file each, named for the licence.
LICENCES_DIR = Path(__file__).parent / "licences"

#: A line that names who holds the copyright, and since when.
COPYRIGHT_LINE = r"(?m)^\W*(?:copyright\s*(?:\(c\)|©|<|\[|\d{4})|©|\(c\)\s*\d{4}).*$"

#: A short first line that names the licence.
HEADING = r"\A\W*[^\r\n]{0,60}\blicen[cs]e\b[^\r\n]{0,30}[\r\n]"

#: Numbers and letters of list items, wherever lines break.
LIST_MARK = r"(?<!\S)\(?(?:\d{1,2}|[a-z])[.)](?!\S)"

#: Spellings that mean the same, after punctuation has become spaces.
SAME_SPELLING = {
    "licence": "license",
    "sub license": "sublicense",
    "non infringement": "noninfringement",
    "merchantibility": "merchantability",
    "all rights reserved": "",
}


def licence_digest(text: Column) -> Column:
    """Digest of the evened-out text; null for null."""
    plain = F.lower(text)
    for left_out in (COPYRIGHT_LINE, HEADING, LIST_MARK, r"[^\p{L}\p{N}]+"):
        plain = F.regexp_replace(plain, left_out, " ")
    for spelling, usual in SAME_SPELLING.items():
        plain = F.replace(plain, F.lit(spelling), F.lit(usual))
    return F.sha2(F.trim(F.regexp_replace(plain, " +", " ")), 256)


def known_licences(spark: SparkSession) -> DataFrame:
    """The library's licence texts: ``licence`` and ``text``."""
    files = sorted(LICENCES_DIR.glob("*.txt"))
    return spark.createDataFrame([(file.stem, file.read_text("utf-8")) for file in files], "licence string, text string")


def find_licences(documents: DataFrame, licences: DataFrame) -> DataFrame:
    """The licence that each document is: ``doc_id`` and ``licence``, null if it is none.

    ``licences`` has ``licence`` and ``text``; of equal texts the first name counts.  An empty
    or null text is no licence.  Other columns of both are ignored.
    """
    nothing = licence_digest(F.lit(""))
    known = licences.select(licence_digest(F.col("text")).alias("digest"), "licence").where(F.col("digest") != nothing)
    known = known.groupBy("digest").agg(F.min("licence").alias("licence"))
    scanned = documents.select("doc_id", licence_digest(F.col("text")).alias("digest"))
    return scanned.join(known, "digest", "left").select("doc_id", "licence")
