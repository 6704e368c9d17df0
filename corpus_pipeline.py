"""A pipeline from raw documents to packed training sequences.

Each stage is a function of the session, the documents that its predecessor kept and the data
folder. All but the last return documents with all of their columns; the last returns the
packed pieces. Every stage is written before the next one reads it. Columns beside
``doc_id`` and ``text`` are handed on unread.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featureworks.llm import contamination, exact_duplicates, near_duplicates, packing, toxicity
from featureworks.llm.storage import broadcast_if_small, table, written


def row_key() -> Column:
    """A hash of a row's id and text, so that rows with a null or repeated id are told apart."""
    return F.xxhash64("doc_id", "text")


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str, threshold: float = 0.7) -> DataFrame:
    """Documents that score below ``threshold`` for toxicity.

    Null and empty texts are scored as texts without any sign of it, and repeated rows alike. Labels
    of one kind only, or none, give all documents the same score. No documents give none.
    """
    model = toxicity.fit(toxicity.training_rows(docs, table(spark, data_dir, "labels")))
    return model.score(docs).where(F.col("score") < threshold).select("record.*")


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each distinct text, that with the largest id.

    Null texts count as empty, so one of all null and empty texts stays. Of rows that repeat an id and a
    text, any one stays. No documents give none.
    """
    return exact_duplicates.unique_texts(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates, whatever their ids.

    Texts without words, null ones too, are like no other and stay. Rows that repeat both an id and a text
    stay or go together. No documents give none.
    """
    found = near_duplicates.near_duplicates(docs.select(row_key().alias("doc_id"), "text"))
    dropped = written(found.where("NOT kept").select(F.col("doc_id").alias("dropped"), "text_key").distinct(), "near-duplicates")
    dropped = broadcast_if_small(dropped)
    same = (row_key() == dropped["dropped"]) & (near_duplicates.text_key(docs["text"]) == dropped["text_key"])
    return docs.join(dropped, same, "left_anti")


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark question; each row is judged by its own text.

    Null and empty texts hold none and stay. No documents give none, and without questions all stay.
    """
    leaks = contamination.contaminated(docs.select(row_key().alias("doc_id"), "text"), table(spark, data_dir, "benchmark"))
    leaks = written(leaks.select(F.col("doc_id").alias("dropped")).distinct(), "leaks")
    return docs.join(broadcast_if_small(leaks), row_key() == leaks["dropped"], "left_anti")


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Training sequences of at most 1024 tokens.

    A null or empty text is its end token alone. Repeated rows are each packed, and no documents give no pieces.
    """
    return packing.pack(docs, packing.default_tokenizer())


STAGES = [
    ("toxicity", drop_toxic),
    ("exact duplicates", drop_exact_duplicates),
    ("near duplicates", drop_near_duplicates),
    ("benchmark contamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the packed pieces."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
