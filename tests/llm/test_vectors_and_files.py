"""Neighbour search against brute force, and lengths in flat token files (all rows are made up)."""

import numpy as np
from pyspark.sql import functions as F

from fleetlog.llm.neighbours import nearest_neighbours
from fleetlog.llm.token_counts import document_lengths


def test_most_true_neighbours_are_found(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(20, 8))
    vectors = np.vstack([centres[i % 20] + 0.2 * rng.normal(size=8) for i in range(1500)] + [centres[0]] * 30)
    odd = [None, [0.0] * 8, [1.0, None] + [0.0] * 6, [float("nan")] * 8, [float("inf")] * 8, [1.0, 2.0]]
    data = [(i, v.tolist(), "clash") for i, v in enumerate(vectors)] + [(9000 + i, v, "") for i, v in enumerate(odd)]
    table = spark.createDataFrame(data, "vec_id bigint, embedding array<double>, part string")
    found = nearest_neighbours(table, F.col("vec_id") % 100 == 0).orderBy("query_id", "rank").collect()
    hits, queries = 0, range(0, len(vectors), 100)
    for query in queries:
        distance = np.sqrt(((vectors - vectors[query]) ** 2).sum(1))
        distance[query] = np.inf
        own = [r for r in found if r.query_id == query]
        assert [r["rank"] for r in own] == list(range(1, 11))
        assert np.allclose([r.score for r in own], [distance[r.vec_id] for r in own], atol=1e-12)
        assert [(r.score, r.vec_id) for r in own] == sorted((r.score, r.vec_id) for r in own)
        hits += len({r.vec_id for r in own} & set(np.lexsort((np.arange(len(vectors)), distance))[:10].tolist()))
    assert len(found) == 10 * len(queries)
    assert hits >= 0.9 * len(found)
    assert nearest_neighbours(table.limit(0), F.lit(True)).count() == 0


def test_lengths_do_not_depend_on_blocks(spark, tmp_path):
    end = 7
    lengths = {"a": [3, 0, 0, 25, 1], "b": [40], "c": [2, 5]}
    for name, own in lengths.items():
        ids = [x for n in own for x in [*range(100, 100 + n), end]]
        np.array(ids[:-1] if name == "c" else ids, "<u4").tofile(tmp_path / name)  # c lacks its last end
    (tmp_path / "empty").touch()
    for block in (1, 4, 1000):
        rows = document_lengths(spark, str(tmp_path), end, block_ids=block).orderBy("file", "document").collect()
        for name, own in lengths.items():
            found = [r for r in rows if r.file.endswith(f"/{name}")]
            assert [r.n_tokens for r in found] == own
            assert [r.document for r in found] == list(range(len(own)))
        assert len(rows) == 8
