"""Words that differ by one letter, grouped under their most common spelling.

The words are one acceptor.  Composed with a transducer that makes one edit, and with the
acceptor again, it accepts exactly the pairs of words that differ by one edit.  The pairs are
enumerated in cells: two words one edit apart share what lies before the edit and what lies
after it, so words with the same beginning and end start in the same state, and each cell is
composed on its own.  A cell with too many words is split where its words may still differ,
down to the one letter by which they do, so no task holds more than a bounded part.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlog.llm.tables import computed_once, corpus_table
from fleetlog.llm.tokens import slices

#: Letters of a word in one byte each: a to z, and the Latin letters from U+00C0 to U+00FF.
LETTERS = bytes([*range(ord("a"), ord("z") + 1), *range(0xC0, 0x100)])
#: Everything else parts words; A to Z become lower case.
TO_WORDS = bytes(c if c in LETTERS else ord(chr(c).lower()) if chr(c).isascii() and chr(c).isupper() else 32 for c in range(256))
SHORTEST, RAREST = 5, 3
#: One of so many words of a text loses a letter, which plants misspellings to find.
MISSPELT = 97
#: Words of a cell before it is split, and of the cells that are composed at once, about.
MAX_CELL, GROUP = 20_000, 50_000
#: Text that is split into words at once, in bytes.
SLICE_BYTES = 4 << 20


# ---------------------------------------------------------------- the words


def words_of(text: str) -> list[bytes]:
    """The lower-cased words of a text, one byte for each letter."""
    return text.encode("latin-1", "replace").translate(TO_WORDS).split()


def misspell(doc_id: int, words: list[bytes]) -> list[bytes]:
    """The words, some without one letter: which ones is fixed by the text's id and the word."""
    start = crc32(b"%d:" % doc_id)
    sums = [crc32(word if word.isascii() else word.decode("latin-1").encode(), start) for word in words]
    for at in np.flatnonzero(np.array(sums, np.int64) % MISSPELT == 0).tolist():
        lost = sums[at] % len(words[at])
        words[at] = words[at][:lost] + words[at][lost + 1 :]
    return words


def count_words(documents: DataFrame, misspelt: bool = False) -> DataFrame:
    """``word`` and ``n`` of words of ``SHORTEST`` letters and more that occur ``RAREST`` times and more.

    ``documents`` has ``doc_id`` and ``text``; a null text has no words.  With ``misspelt`` some
    occurrences lose a letter first.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 1, SLICE_BYTES):
                rows = zip(part.column(0).to_pylist(), part.column(1).to_pylist())
                lists = ((doc_id, words_of(text or "")) for doc_id, text in rows)
                words = chain.from_iterable(misspell(doc_id, own) if misspelt else own for doc_id, own in lists)
                found = pa.array((word for word in words if len(word) >= SHORTEST), pa.binary()).value_counts()
                words = pa.array([word.decode("latin-1") for word in found.field(0).to_pylist()], pa.string())
                yield pa.RecordBatch.from_arrays([words, found.field(1)], ["word", "n"])

    counted = documents.select("doc_id", "text").mapInArrow(count, "word string, n bigint")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= RAREST)


# ---------------------------------------------------------------- cells


def _split(cells: DataFrame) -> DataFrame:
    """Each cell in two: the edit lies in the second half of its open middle, or in the first."""
    half = F.floor((F.col("longest") - F.col("start") - F.col("end")) / 2).cast("int")
    later = F.struct((F.col("start") + half).alias("start"), F.col("end"))
    sooner = F.struct(F.col("start"), (F.col("longest") - F.col("start") - half).alias("end"))
    return cells.select("word", "n", "longest", F.inline(F.array(later, sooner)))


def _cell() -> list[Column]:
    """What the words of a cell have in common."""
    return [F.col("longest"), F.col("start"), F.expr("left(word, start)").alias("head"), F.expr("right(word, end)").alias("tail")]


def near_words(words: DataFrame, max_cell: int = MAX_CELL) -> DataFrame:
    """All pairs of words that differ by one letter inserted, deleted or replaced, in both orders.

    ``words`` has distinct words as ``word`` and their ``n``.  Columns: ``word``, ``near`` and ``near_n``.
    """
    longest = F.explode(F.array(F.length("word"), F.length("word") + 1)).alias("longest")
    open_cells = _split(words.select("word", "n", longest, F.lit(0).alias("start"), F.lit(0).alias("end")))
    parts = []
    while open_cells is not None:
        open_cells = computed_once(open_cells)
        full = open_cells.groupBy(*_cell()).count().where((F.col("count") > max_cell) & (F.length("tail") + F.col("start") < F.col("longest") - 1))
        full = computed_once(full.drop("count"))
        if full.isEmpty():
            parts.append(open_cells)
            open_cells = None
        else:
            named = open_cells.select("word", "n", F.col("end"), *_cell())
            key = full.columns
            parts.append(named.join(full, key, "left_anti").select(*open_cells.columns))
            open_cells = _split(named.join(full, key, "left_semi"))
    cells = parts[0]
    for part in parts[1:]:
        cells = cells.unionByName(part)
    groups = cells.count() // GROUP + 1
    cells = cells.withColumn("group", F.pmod(F.xxhash64(*_cell()), F.lit(groups)))
    return cells.groupBy("group").applyInArrow(_near_in_group, "word string, near string, near_n bigint")


def _near_in_group(table: pa.Table) -> pa.Table:
    words = [word.encode("latin-1") for word in table["word"].to_pylist()]
    n, longest, start, end = (table[name].to_numpy() for name in ("n", "longest", "start", "end"))
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    keys = [(m, s, word[:s], word[len(word) - e :]) for word, m, s, e in zip(words, longest.tolist(), start.tolist(), end.tolist())]
    middles = [word[s : len(word) - e] for word, s, e in zip(words, start.tolist(), end.tolist())]
    order = sorted(range(len(words)), key=lambda i: (keys[i], middles[i]))
    cell = np.cumsum([0, *(keys[a] != keys[b] for a, b in zip(order, order[1:]))])
    a, b = (np.array(order, np.int64)[rows] for rows in edit_pairs([middles[i] for i in order], cell))
    # A pair also turns up in cells for longer words, and in others if one letter stands next to its like.
    width = int(lengths.max()) + 1
    letters = np.array(words, f"S{width}").view(np.uint8).reshape(-1, width)
    common = (letters[a] != letters[b]).argmax(axis=1)
    own = (np.maximum(lengths[a], lengths[b]) == longest[a]) & (start[a] <= common) & (common < longest[a] - end[a])
    a, b = np.concatenate([a[own], b[own]]), np.concatenate([b[own], a[own]])
    word = table["word"].combine_chunks()
    return pa.table({"word": word.take(pa.array(a)), "near": word.take(pa.array(b)), "near_n": pa.array(n[b])})


# ---------------------------------------------------------------- composition


class Acceptor:
    """The smallest automaton that accepts each cell's words from the cell's own first state.

    ``words`` is sorted within cells and has no word twice in a cell.  Row numbers of words follow
    from paths: each edge tells how many words of its state come before those that go through it.
    """

    def __init__(self, words: list[bytes], cell: np.ndarray):
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        width = int(lengths.max(initial=0)) + 1
        letters = np.array(words, f"S{width}").view(np.uint8).reshape(-1, width)
        new = np.append(True, cell[1:] != cell[:-1])
        # The tree of all beginnings.  Nodes are numbered by depth, then by their first word's row.
        first, parent, letter, height, ends = [], [], [], [], []
        rows, above, nodes = np.arange(len(words)), np.full(len(words), -1), 0
        for depth in range(width):
            starts = np.flatnonzero(new)
            node = nodes + np.cumsum(new) - 1
            first.append(rows[starts])
            parent.append(above[starts])
            letter.append(letters[rows[starts], depth - 1] if depth else np.zeros(len(starts), np.uint8))
            height.append(np.maximum.reduceat(lengths[rows], starts) - depth if len(starts) else starts)
            ends.append(lengths[rows[starts]] == depth)
            nodes += len(starts)
            longer = lengths[rows] > depth
            rows, above = rows[longer], node[longer]
            new = np.append(True, (above[1:] != above[:-1]) | (letters[rows[1:], depth] != letters[rows[:-1], depth]))[: len(rows)]
        self.first, parent, letter, height, ends = map(np.concatenate, (first, parent, letter, height, ends))
        inner = np.arange(nodes - np.count_nonzero(parent >= 0), nodes)  # nodes with a node above them
        edges = np.searchsorted(parent[inner], np.arange(nodes + 1))
        # States that accept the same rests are one, found from the ends of words backwards.
        self.state = np.zeros(nodes, np.int64)
        kept, states = [], 0
        step = np.dtype([("letter", "u1"), ("state", "<i8")])
        for level in range(width):
            own = np.flatnonzero(height == level)
            degrees = edges[own + 1] - edges[own]
            below = inner[_ranges(edges[own], degrees)]
            steps = np.zeros(len(below) + len(own), step)
            marks = np.cumsum(degrees + 1) - degrees - 1  # each state's list starts with whether a word ends there
            steps["letter"][marks] = ends[own]
            rest = np.ones(len(steps), bool)
            rest[marks] = False
            steps["letter"][rest], steps["state"][rest] = letter[below], self.state[below]
            bounds = np.append(marks, len(steps)) * step.itemsize
            lists = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(own), [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(steps)])
            codes = lists.dictionary_encode().indices.to_numpy()
            self.state[own] = states + codes
            kept.append(own[np.unique(codes, return_index=True)[1]])
            states += len(kept[-1])
        kept = np.concatenate(kept)
        self.ends = ends[kept]
        degrees = edges[kept + 1] - edges[kept]
        below = inner[_ranges(edges[kept], degrees)]
        self.edges = np.append(0, np.cumsum(degrees))
        self.letter, self.target = letter[below].astype(np.int64), self.state[below]
        self.before = self.first[below] - self.first[parent[below]]
        self.keys = np.repeat(np.arange(states), degrees) * 256 + self.letter


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All numbers from each start on, as many as its length says."""
    return np.arange(lengths.sum()) + np.repeat(starts - np.cumsum(lengths) + lengths, lengths)


def edit_pairs(words: list[bytes], cell: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows of words of one cell that differ by one edit, each pair once.

    Composes the acceptor with one edit and with itself.  Up to the edit both copies are in the same
    state, so what an edit leads to is found once for each state and then read for every path there.
    """
    if not words:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    graph = Acceptor(words, cell)
    degrees = np.diff(graph.edges)
    edge = np.arange(len(graph.target))
    source = np.repeat(np.arange(len(degrees)), degrees)
    # One letter replaced: two different edges of a state.
    later = graph.edges[source + 1] - edge - 1
    one, other = np.repeat(edge, later), _ranges(edge + 1, later)
    # One letter more: an edge on one side, none on the other, which must not go on with the same letter.
    at = np.concatenate([source[one], source])
    left, right = np.concatenate([graph.target[one], graph.target]), np.concatenate([graph.target[other], source])
    i, j = np.concatenate([graph.before[one], graph.before]), np.concatenate([graph.before[other], np.zeros_like(edge)])
    barred = np.concatenate([np.full(len(one), -1), graph.letter])
    found = []
    while len(at):
        both = graph.ends[left] & graph.ends[right]
        found.append((at[both], i[both], j[both]))
        row, step = np.repeat(np.arange(len(at)), degrees[left]), _ranges(graph.edges[left], degrees[left])
        wanted = right[row] * 256 + graph.letter[step]
        match = np.minimum(np.searchsorted(graph.keys, wanted), len(edge) - 1)
        good = (graph.keys[match] == wanted) & (graph.letter[step] != barred[row])
        row, step, match = row[good], step[good], match[good]
        at, i, j = at[row], i[row] + graph.before[step], j[row] + graph.before[match]
        left, right, barred = graph.target[step], graph.target[match], np.full(len(row), -1)
    at, i, j = map(np.concatenate, zip(*found)) if found else (np.empty(0, np.int64),) * 3
    order = np.argsort(at, kind="stable")
    bounds = np.searchsorted(at[order], np.arange(len(degrees) + 1))
    each = np.diff(bounds)[graph.state]
    pair = order[_ranges(bounds[graph.state], each)]
    base = np.repeat(graph.first, each)
    return base + i[pair], base + j[pair]


# ---------------------------------------------------------------- spellings


def group_spellings(words: DataFrame) -> DataFrame:
    """Each word with the more common spelling it is a variant of, if any.

    ``words`` has distinct words as ``word`` and their counts ``n``.  A word's ``form`` is its most common near
    word, of equal ones the first in code-point order, if that is at least twice as common.  ``root`` follows
    forms to the last; counts at least double with each, so this ends.  ``n_near`` counts near words.
    """
    words = computed_once(words.select("word", "n"))
    best = F.min_by(F.struct("near", "near_n"), F.struct(-F.col("near_n"), F.col("near")))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    joined = words.join(near, "word", "left")
    common = F.col("best.near_n") >= 2 * F.col("n")
    found = computed_once(
        joined.select(
            "word", "n", F.coalesce("n_near", F.lit(0).cast("bigint")).alias("n_near"),
            F.when(common, F.col("best.near")).alias("form"), F.when(common, F.col("best.near_n")).alias("form_n"),
        )
    )
    roots = computed_once(found.where("form IS NOT NULL").select("word", F.col("form").alias("root")))
    moved = True
    while moved:  # each turn doubles the steps taken
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = computed_once(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        moved = not roots.where("moved").isEmpty()
        roots = roots.drop("moved")
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def document_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The words of all documents, some misspelt on purpose, with the spellings they belong to."""
    return group_spellings(count_words(corpus_table(spark, tables_dir, "documents"), misspelt=True))
