"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlog.llm.tables import computed_once


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "low"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from each linked node: columns ``node`` and ``component``.

    ``links`` has two columns of one ordered type; direction, repeats and self-links do
    not matter, and links with a null end are ignored.  Nodes without links are absent.

    Each pass first points the larger neighbours of every node at its smallest
    neighbour, then does the same for the smaller ones, until nothing changes.  The edge
    set never grows, the number of passes grows with the logarithm of the longest path,
    and every pass ends in the shared checkpoint folder.
    """
    a, b = (F.col(c) for c in links.columns)
    edges = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("low"))
    edges = computed_once(edges.where((a != b)).distinct())
    before = None
    while (now := _fingerprint(edges)) != before:
        before = now
        both = edges.unionByName(edges.select(F.col("low").alias("node"), F.col("node").alias("low")))
        lowest = both.groupBy("node").agg(F.least(F.min("low"), F.col("node")).alias("lowest"))
        larger = both.where("low > node").join(lowest, "node")
        edges = larger.select(F.col("low").alias("node"), F.col("lowest").alias("low")).distinct()
        lowest = edges.groupBy("node").agg(F.min("low").alias("lowest"))
        smaller = edges.join(lowest, "node").where("low != lowest").select(F.col("low").alias("node"), F.col("lowest").alias("low"))
        edges = computed_once(smaller.unionByName(lowest.toDF("node", "low")).distinct())
    return edges.toDF("node", "component")
