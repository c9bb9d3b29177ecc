"""An order of documents in which every source keeps to its target share.

Each source's text is cut into blocks of equal size.  A source of weight ``w`` must deliver
its block ``j`` between ``(j - 1) / w`` and ``j / w``: it is released at the first time and
due at the second.  At every step the released block that is due first goes next, so no
source is ever a whole block ahead of or behind its share.  Documents stay whole and go with
the block that they begin in, so counted in characters a source may be off by one block and
its longest document.

With weights in whole parts the schedule repeats after as many steps as there are parts.
Only that one period is worked out, from the weights alone; every block then finds its own
step by arithmetic.  When a source has run out, its steps fall away and the others keep their
proportions.  No document is dropped or repeated.
"""

from __future__ import annotations

import heapq
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlog.llm.tables import computed_once, corpus_table

#: Characters of one block.
BLOCK_CHARACTERS = 1 << 16
#: Steps after which the schedule repeats.
PARTS = 1000
#: Shares grow as the source's size to this power: small sources get more than their size.
SIZE_POWER = 0.5
#: Parts in which a source's documents are numbered at the same time.
NUMBERING_PARTS = 256


def whole_parts(shares: Mapping[str | None, float], parts: int = PARTS) -> dict[str | None, int]:
    """Shares as whole parts that add up to ``parts``, by largest remainder, 1 at least.

    There are never fewer parts than shares.
    """
    total, spare = sum(shares.values()), max(0, parts - len(shares))
    exact = {name: share / total * spare for name, share in shares.items()}
    found = {name: 1 + int(x) for name, x in exact.items()}
    left = max(parts, len(shares)) - sum(found.values())
    for name in sorted(exact, key=lambda name: (int(exact[name]) - exact[name], str(name)))[:left]:
        found[name] += 1
    return found


def schedule(weights: Mapping[str | None, int]) -> dict[str | None, list[int]]:
    """For each source the steps of one period at which its blocks go, in order."""
    period = sum(weights.values())
    steps: dict[str | None, list[int]] = {name: [] for name in weights}
    order = {name: place for place, name in enumerate(weights)}
    waiting = [(0, place, name) for name, place in order.items()]  # by release
    ready: list[tuple[int, int, str | None]] = []  # by deadline
    heapq.heapify(waiting)
    for step in range(period):
        while waiting and waiting[0][0] <= step:
            _, place, name = heapq.heappop(waiting)
            due = -(-(len(steps[name]) + 1) * period // weights[name])
            heapq.heappush(ready, (due, place, name))
        _, place, name = heapq.heappop(ready)
        steps[name].append(step)
        if len(steps[name]) < weights[name]:
            heapq.heappush(waiting, (len(steps[name]) * period // weights[name], place, name))
    return steps


def with_blocks(documents: DataFrame, size: Column, block_size: int = BLOCK_CHARACTERS) -> DataFrame:
    """Columns ``doc_id``, ``source``, ``size`` and ``block``, the document's block in its source.

    Sizes are summed up in a fixed pseudo-random order.  Each source is numbered in parts
    whose totals are then added up, so a source with most of the documents is shared out.
    """
    part = F.pmod(F.xxhash64("doc_id"), F.lit(NUMBERING_PARTS)).alias("part")
    sized = computed_once(documents.select("doc_id", "source", size.cast("bigint").alias("size"), part))
    totals = sized.groupBy("source", "part").agg(F.sum("size").alias("total"))
    earlier = "sum(total) OVER (PARTITION BY source ORDER BY part ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    totals = totals.select(F.col("source").alias("of"), F.col("part").alias("at"), F.expr(f"coalesce({earlier}, 0)").alias("before"))
    within = (
        "sum(size) OVER (PARTITION BY source, part ORDER BY xxhash64(doc_id, 'order'), doc_id "
        "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - size"
    )
    # One row for each source and part, far fewer than documents.
    placed = sized.withColumn("within", F.expr(within))
    placed = placed.join(totals, F.col("source").eqNullSafe(F.col("of")) & (F.col("part") == F.col("at")))
    block = F.floor((F.col("before") + F.col("within")) / block_size).cast("bigint")
    return placed.select("doc_id", "source", "size", block.alias("block"))


def mixed_order(
    documents: DataFrame, shares: Mapping[str | None, float] | None = None, block_size: int = BLOCK_CHARACTERS
) -> DataFrame:
    """Where each document goes: ``doc_id``, ``source``, ``size``, ``block``, ``step``.

    Documents are read by ``step``, then ``doc_id``.  ``size`` is the text's characters, 0 for
    null.  ``shares`` names every source's target; by default they follow the sources'
    sizes to the power ``SIZE_POWER``.  A null source is a source of its own.
    """
    placed = with_blocks(documents, F.coalesce(F.length("text"), F.lit(0)), block_size)
    if shares is None:
        sizes = placed.groupBy("source").agg(F.sum("size").alias("size")).orderBy("source").collect()
        shares = {row["source"]: max(row["size"], 1) ** SIZE_POWER for row in sizes}
    if not shares:
        return placed.withColumn("step", F.lit(0).cast("bigint"))
    weights = whole_parts(shares)
    period = sum(weights.values())
    rows = [(name, len(steps), steps) for name, steps in schedule(weights).items()]
    spark = documents.sparkSession
    # One row for each source, with as many steps as it has parts: bounded by the period.
    table = F.broadcast(spark.createDataFrame(rows, "of string, weight int, steps array<int>"))
    step = F.floor(F.col("block") / F.col("weight")) * period + F.get("steps", (F.col("block") % F.col("weight")).cast("int"))
    joined = placed.join(table, F.col("source").eqNullSafe(F.col("of")))
    return joined.select("doc_id", "source", "size", "block", step.cast("bigint").alias("step"))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every document in the training mix."""
    return mixed_order(corpus_table(spark, tables_dir, "documents"))


def in_mixed_order(documents: DataFrame) -> DataFrame:
    """All documents with all their columns, sorted by their place in the training mix.

    Rows that share an id, or have none, go to the first of their places.
    """
    places = mixed_order(documents).groupBy(F.col("doc_id").alias("of")).agg(F.min("step").alias("step"))
    joined = documents.select(F.struct("*").alias("document"), "doc_id").join(places, F.col("doc_id").eqNullSafe(F.col("of")))
    return joined.orderBy("step", "doc_id").select("document.*")
