"""Words of whole texts as Arrow and numpy arrays, shared by the text operators.

A word is a run of characters other than ASCII white space.  Only A-Z are
lower-cased.  A null text has no words.
"""

from __future__ import annotations

from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

#: A pattern for the white space between words, in Java's syntax.
WHITE_SPACE = r"[ \t-\r]+"


def lower_ascii(text: Column) -> Column:
    """The text with A-Z in lower case and all other characters as they are."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All lower-cased words in order as UTF-8, and the bounds of each text in them."""
    lists = [(text or "").encode().lower().split() for text in texts.to_pylist()]
    bounds = np.concatenate([[0], np.cumsum(np.fromiter(map(len, lists), np.int64, len(lists)))]).astype(np.int64)
    return pa.array(list(chain.from_iterable(lists)), pa.large_binary()), bounds


def encode_words(words: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """For each word its place among the distinct words, and those words."""
    coded = words.dictionary_encode()
    return coded.indices.to_numpy(), coded.dictionary


def hash_words(words: pa.Array) -> np.ndarray:
    """XXH64 of each word's UTF-8 bytes."""
    return np.fromiter(map(xxhash.xxh64_intdigest, words.to_pylist()), np.uint64, len(words))


def sums_by_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of the values between each pair of neighbouring bounds."""
    starts, full = bounds[:-1], np.diff(bounds) > 0
    sums = np.zeros(len(starts), values.dtype)
    if full.any():
        sums[full] = np.add.reduceat(values, starts[full])
    return sums
