"""From raw documents to packed training sequences, one stage after another.

Each stage takes all documents that the stage before it kept.  Its result is written to the
cluster's shared folder and read again, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlog.llm.mixing import in_mixed_order
from fleetlog.llm.packing import pack_corpus
from fleetlog.llm.quality import drop_poor
from fleetlog.llm.simhash import keep_one_of_each_group
from fleetlog.llm.tables import corpus_table
from fleetlog.llm.toxicity import drop_toxic
from fleetlog.session import new_work_dir


STAGES = [
    ("toxicity", lambda spark, docs, sf_dir: drop_toxic(docs, corpus_table(spark, sf_dir, "labels"))),
    ("quality rules", lambda spark, docs, sf_dir: drop_poor(docs)),
    ("near duplicates", lambda spark, docs, sf_dir: keep_one_of_each_group(docs)),
    ("source mixing", lambda spark, docs, sf_dir: in_mixed_order(docs)),
    ("packing", lambda spark, docs, sf_dir: pack_corpus(docs)),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed sequences of the table ``documents`` in ``sf_dir``."""
    docs = corpus_table(spark, sf_dir, "documents")
    folder = new_work_dir(spark, "corpus")
    for place, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{place}-{name.replace(' ', '-')}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
