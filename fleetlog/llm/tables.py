"""Corpus tables and cut lineage for the operators of this package."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlog.session import checkpoint_root
from fleetlog.sources.tables import table_path


def corpus_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One of ``documents``, ``labels``, ``pages`` or ``embeddings`` with its stored columns."""
    return spark.read.parquet(table_path(tables_dir, name))


def computed_once(df: DataFrame) -> DataFrame:
    """The rows written to the cluster's shared checkpoint folder and read from there.

    For a result that several later steps read.  It survives lost executors, and Spark
    removes it when nothing refers to it any more.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint()
