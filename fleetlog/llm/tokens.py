"""Token ids of whole texts under a byte-level BPE vocabulary, in Arrow batches."""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
import tokenizers

#: File names in the vocabulary folder: the tokenizer, and its vocabulary as ranks.
TOKENIZER_FILE = "byte_bpe_50k.json"
RANKS_FILE = "byte_bpe_50k.tiktoken"
#: How the vocabulary's texts are split before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Stands for the end of a document.
END_ID = 1
#: Text that is encoded at once, in bytes.
SLICE_BYTES = 12 << 20


class TextEncoder:
    """Encodes texts as the tokenizer file does without added special tokens.

    Texts without the name of a special token go through the same vocabulary as ranks,
    which takes a quarter of the time.
    """

    def __init__(self, vocabulary_dir: str):
        self._exact = tokenizers.Tokenizer.from_file(os.path.join(vocabulary_dir, TOKENIZER_FILE))
        with open(os.path.join(vocabulary_dir, RANKS_FILE), "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._plain = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self._special = [t.content for t in self._exact.get_added_tokens_decoder().values()]

    def encode(self, text: str) -> np.ndarray:
        """Ids of one text; the names of special tokens in it become their ids."""
        if any(name in text for name in self._special):
            return np.array(self._exact.encode(text, add_special_tokens=False).ids, np.uint32)
        return self._plain.encode_to_numpy(text, disallowed_special=()).astype(np.uint32, copy=False)

    def encode_documents(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, each followed by the end id, and the bounds of each text in them."""
        end = np.array([END_ID], np.uint32)
        parts = [part for text in texts.to_pylist() for part in (self.encode(text or ""), end)]
        ends = np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)))
        return np.concatenate([end[:0], *parts]), np.concatenate([[0], ends[1::2]])


@lru_cache(maxsize=1)
def encoder(vocabulary_dir: str) -> TextEncoder:
    """The encoder of this process; loading one takes longer than encoding a small batch."""
    return TextEncoder(vocabulary_dir)


def slices(batch: pa.RecordBatch, column: int, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows whose texts hold about ``most`` bytes, one row at least."""
    if not batch.num_rows:
        return
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    share = np.cumsum(sizes, dtype=np.int64) // most
    edges = [0, *(np.flatnonzero(np.diff(share)) + 1).tolist(), batch.num_rows]
    for low, high in zip(edges, edges[1:]):
        yield batch.slice(low, high - low)
