"""Loaders for the corpus tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from quayside.cluster import repartition_across_cores
from quayside.sources.datasets import table_path


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``labels`` (doc_id, quality), ``benchmark`` (item_id, text) or ``embeddings`` (vec_id, embedding, label)."""
    return spark.read.parquet(table_path(data_dir, name))


def load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``documents`` (doc_id, text, ...), repartitioning if it has too few partitions to use all cores."""
    docs = load_table(spark, data_dir, "documents")
    return (
        repartition_across_cores(docs, "doc_id")
        if docs.rdd.getNumPartitions() < spark.sparkContext.defaultParallelism
        else docs
    )
