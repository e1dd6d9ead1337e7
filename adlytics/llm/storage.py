"""Reading the corpus tables and cutting lineage through written tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adlytics.sources.readers import table_path
from adlytics.sources.writers import new_scratch


def corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One of the corpus tables (documents, pages, embeddings, conversations) in ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written under the session's shared scratch folder and read back.

    Later reads never recompute ``df``, and they survive the loss of any executor."""
    path = new_scratch(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
