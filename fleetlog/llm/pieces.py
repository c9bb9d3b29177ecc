"""Token ids of texts under a SentencePiece model of type BPE, and back.

Merging pairs one by one gives each prefix of a text exactly one last token.  So a table with
that token for every prefix, filled from left to right, holds the whole encoding: of the pieces
that end at a place, as an automaton finds them, the last token is the one that goes with the
last token of the prefix before it.  Two tokens go together if merging their joint text gives
the same two again.  The ids are read off the table from its end.

Pieces hold spaces at their start only, so a text is cut before each run of spaces, and each
distinct part of a batch is encoded once.
"""

from __future__ import annotations

import codecs
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession

from fleetlog.llm.tables import corpus_table
from fleetlog.llm.tokens import slices

#: The model's file in the vocabulary folder.
PIECE_FILE = "piece_bpe_32k.model"
#: How pieces write a space.
SPACE = "▁"
#: Text that is encoded at once, in bytes.
SLICE_BYTES = 4 << 20
#: Parts up to so many bytes are remembered, and how many of them (some 100 MB).
SHORT, REMEMBERED = 32, 1 << 19

# The library decodes every byte of a broken character to a mark of its own.
codecs.register_error("mark-each-byte", lambda error: ("�" * (error.end - error.start), error.end))


class PieceCoder:
    """Encodes and decodes as the library does with the same model file, without sampling."""

    def __init__(self, model_file: str):
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        self._normalize = model.normalize
        self.end_id = model.eos_id()
        size = model.get_piece_size()
        special = [model.is_control(i) or model.is_unknown(i) or model.is_unused(i) for i in range(size)]
        self._ids = {model.id_to_piece(i): i for i in range(size) if not special[i] and not model.is_byte(i)}
        byte_of = {i: int(model.id_to_piece(i)[1:-1], 16) for i in range(size) if model.is_byte(i)}
        #: Ids as four bytes each.
        self._written = {piece: _written(i) for piece, i in self._ids.items()}
        self._written_bytes = {byte: _written(i) for i, byte in byte_of.items()}
        self._unknown = _written(model.unk_id())
        scores = {piece: -model.get_score(i) for piece, i in self._ids.items()}
        order = {score: place for place, score in enumerate(sorted(set(scores.values())))}
        #: When a piece is merged: lower comes first.
        self._turn = {piece: order[score] for piece, score in scores.items() if len(piece) > 1}
        self._halves = {piece: halves for piece in self._turn if (halves := self._last_merge(piece))}
        self._matches = ahocorasick.Automaton()
        for piece in {*self._halves, *chain.from_iterable(self._turn), *(p for p in self._ids if len(p) == 1)}:
            self._matches.add_word(piece, (piece, len(piece)))
        self._matches.make_automaton()
        in_front = all(SPACE not in piece.lstrip(SPACE) for piece in self._ids)
        self._parts = re.compile(rb" *[^ ]+| +" if in_front else rb"(?s).+")
        self._go_together = lru_cache(1 << 19)(self._compatible)
        self._short_part = lru_cache(REMEMBERED)(self._encode_part)
        texts = [b"" if special[i] else bytes([byte_of[i]]) if i in byte_of else model.id_to_piece(i).replace(SPACE, " ").encode() for i in range(size)]
        texts[model.unk_id()] = " ⁇ ".encode()
        self._texts = pa.array(texts, pa.large_binary())
        self._spaced = np.array([model.id_to_piece(i).startswith(SPACE) for i in range(size)])

    def _last_merge(self, piece: str) -> tuple[str, str] | None:
        """The two tokens that merge into ``piece`` at last; None if its text never becomes one token."""
        parts = list(piece)
        while len(parts) > 2:
            turn, at = min((self._turn.get(a + b, np.inf), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if turn == np.inf:
                return None
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts[0], parts[1]

    def _compatible(self, left: str, right: str) -> bool:
        """True if the text of both tokens is encoded as these two.

        Goes back through the merges on both sides of the border.  A merge across it would have come
        first if its turn is before that of the merge taken back; at the same turn the left one comes first.
        """
        before = np.inf
        while True:
            if self._turn.get(left + right, np.inf) < before:
                return False
            left_turn, right_turn = self._turn.get(left, -1), self._turn.get(right, -1)
            if len(left) == len(right) == 1:
                return True
            if len(right) == 1 or (len(left) > 1 and left_turn > right_turn):
                before, left = left_turn, self._halves[left][1]
            else:
                before, right = right_turn + 0.5, self._halves[right][0]

    def _encode_part(self, part: bytes) -> bytes:
        text = part.decode().replace(" ", SPACE)
        last: list[str | None] = [None] * (len(text) + 1)
        go_together = self._go_together
        for end, (piece, size) in self._matches.iter(text):
            end += 1
            if last[end] is None:
                before = last[end - size]
                if before is None or go_together(before, piece):
                    last[end] = piece
        found: list[bytes] = []
        at = len(text)
        while at:
            piece = last[at] or text[at - 1]
            if piece in self._written:
                found.append(self._written[piece])
            else:
                found.extend(self._written_bytes.get(byte, self._unknown) for byte in reversed(piece.encode()))
            at -= len(piece)
        return b"".join(reversed(found))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, each with the end id after it, and the bounds of each text in them.

        A null text counts as empty.
        """
        lists = [self._parts.findall(self._normalize(text or "").replace(SPACE, " ").encode()) for text in texts.to_pylist()]
        end = b""  # stands for the end id, as no part is empty
        coded = pa.array(chain.from_iterable([*parts, end] for parts in lists), pa.large_binary()).dictionary_encode()
        parts = [
            _written(self.end_id) if part == end else self._short_part(part) if len(part) <= SHORT else self._encode_part(part)
            for part in coded.dictionary.to_pylist()
        ]
        ends = np.cumsum([0, *(len(parts) + 1 for parts in lists)])
        data, bounds = _joined(pa.array(parts, pa.large_binary()), coded.indices, ends)
        return np.frombuffer(data, "<i4"), bounds // 4

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> Iterator[str]:
        """The text of each run of ids, with or without the end id."""
        data, places = _joined(self._texts, pa.array(ids), bounds)
        for first, after, low, high in zip(bounds, bounds[1:], places, places[1:]):
            # The library puts a space before each text, and takes it off again.
            spaced = first < after and self._spaced[ids[first]]
            yield str(data[low + spaced : high], "utf-8", "mark-each-byte")


def _written(number: int) -> bytes:
    return number.to_bytes(4, "little")


def _joined(values: pa.Array, places: pa.Array, bounds: np.ndarray) -> tuple[memoryview, np.ndarray]:
    """The values at ``places`` in one piece, and where each run of places begins and ends in it."""
    taken = values.take(places)
    offsets = np.frombuffer(taken.buffers()[1], np.int64, len(places) + 1)
    return memoryview(taken.buffers()[2] or b"")[: offsets[-1]], offsets[bounds]


@lru_cache(maxsize=1)
def piece_coder(model_file: str) -> PieceCoder:
    """The coder of this process; building its tables takes a second."""
    return PieceCoder(model_file)


def map_encoded(
    documents: DataFrame, model_file: str, schema: str, make: Callable[[PieceCoder, np.ndarray, np.ndarray], list[pa.Array]]
) -> DataFrame:
    """``doc_id`` and what ``make`` gets from the ids of the documents and their bounds, one value each.

    ``documents`` has ``doc_id`` and ``text``.  Every row gives one row, repeated ids and null
    texts included.  ``schema`` names and types all columns.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = piece_coder(model_file)
        for batch in batches:
            for part in slices(batch, 1, SLICE_BYTES):
                columns = [part.column(0), *make(coder, *coder.encode(part.column(1)))]
                yield pa.RecordBatch.from_arrays(columns, names)

    names = [column.split()[0] for column in schema.split(", ")]
    return documents.select("doc_id", "text").mapInArrow(encode, schema)


def encode_documents(documents: DataFrame, model_file: str) -> DataFrame:
    """The token ids of each document: columns ``doc_id`` and ``ids``."""
    return map_encoded(
        documents, model_file, "doc_id bigint, ids array<int>", lambda coder, ids, bounds: [pa.ListArray.from_arrays(bounds.astype(np.int32), ids)]
    )


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document the number of its tokens and digests of its ids and of the text they decode to."""
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], PIECE_FILE)

    def digests(coder: PieceCoder, ids: np.ndarray, bounds: np.ndarray) -> list[pa.Array]:
        numbers, ends = _joined(_decimals(), pa.array(ids), bounds)
        return [
            pa.array(np.diff(bounds)),
            pa.array([sha256(numbers[low : high - 1]).hexdigest() for low, high in zip(ends, ends[1:])], pa.string()),
            pa.array([sha256(text.encode()).hexdigest() for text in coder.decode(ids, bounds)], pa.string()),
        ]

    schema = "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    return map_encoded(corpus_table(spark, tables_dir, "documents"), model_file, schema, digests)


@lru_cache(maxsize=1)
def _decimals(most: int = 1 << 18) -> pa.Array:
    """Each id in decimal with a space after it."""
    return pa.array([b"%d " % i for i in range(most)], pa.large_binary())
