"""Nearest neighbours through learnt partitions.

On a bounded sample of vectors the graph of nearest neighbours is cut into parts of equal
size with few edges between them, and a softmax classifier learns from it in which parts a
vector's neighbours lie.  The classifier then files every vector under its likeliest part,
and sends each query to its likeliest parts, as many as the sample needs for the wanted
recall.  There the exact distances decide.

A part is searched in blocks of rows and of queries, each pair of blocks by a task of its
own, so that neither a popular part nor a long list of queries ends up in one place.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlog.llm.tables import computed_once, corpus_table

NEIGHBOURS = 10
PARTS = 16
#: Vectors that the partition and the classifier are fitted on.
SAMPLE_ROWS = 4000
#: Share of true neighbours that the searched parts must hold on the sample.
TARGET_RECALL = 0.97
#: Rows and queries that one task compares.
ROW_BLOCK, QUERY_BLOCK = 50_000, 2_000


def _distances(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Squared distances up to rounding."""
    return np.maximum((queries**2).sum(1)[:, None] + (rows**2).sum(1) - 2 * queries @ rows.T, 0)


def neighbour_graph(vectors: np.ndarray, count: int = NEIGHBOURS) -> np.ndarray:
    """The nearest other vectors of each vector, by row number."""
    count = min(count, len(vectors) - 1)
    found = np.empty((len(vectors), count), np.int64)
    for low in range(0, len(vectors), 500):
        distance = _distances(vectors[low : low + 500], vectors)
        distance[np.arange(len(distance)), low + np.arange(len(distance))] = np.inf
        found[low : low + 500] = np.argpartition(distance, count - 1, axis=1)[:, :count] if count else 0
    return found


def balanced_parts(vectors: np.ndarray, graph: np.ndarray, parts: int = PARTS, rounds: int = 12) -> np.ndarray:
    """A part for each vector, of equal sizes, that keeps graph neighbours together.

    Starts from slices along the main directions.  In every round each vector asks for the
    part that most of its neighbours are in; the surest are served first while there is room.
    """
    room = -(-len(vectors) // parts)
    main = np.linalg.svd(vectors - vectors.mean(0), full_matrices=False)[2][:2]
    along, across = (vectors @ main[i % len(main)] for i in (0, 1))
    side = max(1, int(parts**0.5))
    slab = np.argsort(np.argsort(along, kind="stable")) * side // len(vectors)
    found = np.empty(len(vectors), np.int64)
    found[np.lexsort((across, slab))] = np.arange(len(vectors)) // room
    for _ in range(rounds):
        votes = np.zeros((len(vectors), parts))
        for column in graph.T:
            votes[np.arange(len(vectors)), found[column]] += 1
            np.add.at(votes, (column, found), 1)
        votes[np.arange(len(vectors)), found] += 0.5
        wishes, free = np.argsort(-votes, axis=1, kind="stable"), np.full(parts, room)
        for row in np.argsort(-votes.max(1), kind="stable"):
            found[row] = next(part for part in wishes[row] if free[part])
            free[found[row]] -= 1
    return found


@dataclass(frozen=True)
class Router:
    """Softmax weights from a vector to its parts, and how many parts a query is sent to."""

    weights: np.ndarray
    probes: int

    def ranked(self, vectors: np.ndarray) -> np.ndarray:
        """Parts of each vector from the likeliest to the least likely."""
        return np.argsort(-(_with_one(vectors) @ self.weights), axis=1, kind="stable")


def _with_one(vectors: np.ndarray) -> np.ndarray:
    length = np.linalg.norm(vectors, axis=1, keepdims=True)
    return np.hstack([vectors / length, np.ones((len(vectors), 1))])


def fit_router(vectors: np.ndarray, parts: int = PARTS, recall: float = TARGET_RECALL) -> Router:
    """Partition the sample's graph, learn it, and find how many parts give the recall."""
    if len(vectors) < 4 * parts:
        width = vectors.shape[1] if vectors.ndim == 2 else 0
        return Router(np.zeros((width + 1, 1)), 1)
    graph = neighbour_graph(vectors)
    part = balanced_parts(vectors, graph, parts)
    target = np.eye(parts)[np.column_stack([part, part[graph]])].mean(1)
    rows, weights, speed = _with_one(vectors), np.zeros((vectors.shape[1] + 1, parts)), 0.0
    for _ in range(300):
        score = rows @ weights
        score = np.exp(score - score.max(1, keepdims=True))
        slope = rows.T @ (target - score / score.sum(1, keepdims=True)) / len(rows) - 1e-5 * weights
        speed = 0.9 * speed + 5.0 * slope
        weights = weights + speed
    order = Router(weights, parts).ranked(vectors)
    place = np.argsort(order, axis=1)  # place of each part in a vector's order
    needed = place[np.arange(len(vectors))[:, None], order[graph, 0]]
    return Router(weights, int(np.quantile(needed, recall, method="higher")) + 1)


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), len(flat) // max(len(column), 1))


def _usable(vector: Column) -> Column:
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & ~bad & F.exists(vector, lambda x: x != 0)


def _search(count: int):
    def search(rows: pa.Table, queries: pa.Table) -> pa.Table:
        found = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        if rows.num_rows and queries.num_rows:
            ids, vectors = rows["vec_id"].to_numpy(), _matrix(rows["embedding"])
            asked, wanted = queries["vec_id"].to_numpy(), _matrix(queries["embedding"])
            for low in range(0, len(asked), 100):
                near = _distances(wanted[low : low + 100], vectors)
                for query, vector, distance in zip(asked[low : low + 100], wanted[low : low + 100], near):
                    distance[ids == query] = np.inf
                    limit = np.partition(distance, count - 1)[count - 1] if len(distance) > count else np.inf
                    # All that may tie with the last one after rounding are measured exactly.
                    some = np.flatnonzero((distance <= limit * (1 + 1e-9) + 1e-9) & (ids != query))
                    exact = np.sqrt(((vectors[some] - vector) ** 2).sum(1))
                    best = np.lexsort((ids[some], exact))[:count]
                    found.append((np.full(len(best), query), ids[some][best], exact[best]))
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*found)))))

    return search


def nearest_neighbours(vectors: DataFrame, is_query: Column, count: int = NEIGHBOURS) -> DataFrame:
    """The nearest vectors found for each query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``vectors`` has ``vec_id`` and ``embedding``; ``is_query`` picks the queries among them.
    ``score`` is the Euclidean distance in double precision.  Ties go to the smaller id, and a
    query never finds its own id.  Vectors take no part that are null, zero, of another length
    than most, or hold null or non-finite components.  Other columns are ignored.
    """
    spark = vectors.sparkSession
    usable = vectors.where(_usable(F.col("embedding")) & F.col("vec_id").isNotNull())
    width = usable.agg(F.mode(F.size("embedding"), True)).first()[0]
    usable = usable.where(F.size("embedding") == F.lit(width)).select(
        F.col("vec_id").cast("bigint").alias("vec_id"), "embedding", F.coalesce(is_query, F.lit(False)).alias("asks")
    )
    sample = usable.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).select("embedding").toArrow()
    router = spark.sparkContext.broadcast(fit_router(_matrix(sample["embedding"])))

    @F.arrow_udf("array<int>")
    def parts_of(embedding: pa.Array) -> pa.Array:
        ranked = router.value.ranked(_matrix(embedding))[:, : router.value.probes].astype(np.int32)
        offsets = np.arange(0, ranked.size + 1, ranked.shape[1], dtype=np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(ranked.ravel()))

    filed = computed_once(usable.withColumn("parts", parts_of("embedding")))
    part = F.get("parts", F.lit(0))
    sizes = filed.groupBy(part.alias("part")).agg(F.count("*").alias("rows")).collect()
    blocks = {row["part"]: -(-row["rows"] // ROW_BLOCK) for row in sizes}
    query_blocks = max(1, -(-filed.where("asks").count() // QUERY_BLOCK))
    if not blocks:
        blocks = {0: 1}
    block_count = F.element_at(F.create_map(*(F.lit(x) for pair in blocks.items() for x in pair)), F.col("part"))
    spread = F.xxhash64("vec_id")
    every = F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1)))
    rows = filed.select("vec_id", "embedding", part.alias("part"), every.alias("query_block"))
    rows = rows.withColumn("block", F.pmod(spread, block_count).cast("int"))
    queries = filed.where("asks").select("vec_id", "embedding", F.explode("parts").alias("part"))
    queries = queries.where(block_count.isNotNull()).select(
        "*", F.pmod(spread, F.lit(query_blocks)).cast("int").alias("query_block"),
        F.explode(F.sequence(F.lit(0), block_count.cast("int") - 1)).alias("block"),
    )
    key = ("part", "block", "query_block")
    found = rows.groupBy(*key).cogroup(queries.groupBy(*key)).applyInArrow(
        _search(count), "query_id bigint, vec_id bigint, score double"
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= count)


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one, by id."""
    return nearest_neighbours(corpus_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0)
