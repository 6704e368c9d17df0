"""Subword vocabularies as ``(token, id)`` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from featureworks.sources.schemas import WORDPIECE_VOCAB


def vocabulary_table(spark: SparkSession, path: str) -> DataFrame:
    """A vocabulary saved as Parquet (``token`` string, ``id`` int)."""
    return spark.read.schema(WORDPIECE_VOCAB).parquet(path)


def vocabulary_from_lines(spark: SparkSession, path: str) -> DataFrame:
    """A one-token-per-line vocabulary file; the id is the 0-based line number."""
    lines = spark.sparkContext.textFile(path, minPartitions=1).zipWithIndex()
    return spark.createDataFrame(lines.map(lambda t: (t[0], int(t[1]))), WORDPIECE_VOCAB)


def save_vocabulary(vocab: DataFrame, path: str) -> str:
    vocab.select("token", "id").write.mode("overwrite").parquet(path)
    return path
