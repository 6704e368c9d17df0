"""Exact duplicates: documents whose texts have the same bytes.

Texts are grouped by a 128-bit hash together with the text itself, so Spark compares the
bytes of texts that share a hash and a collision never joins two groups. Equal texts are
combined before the shuffle, so a text that a third of the rows repeat moves once per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featureworks.llm.storage import table


def _hash(text: Column) -> Column:
    return F.unhex(F.md5(text))


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its group of equal texts and whether it stays.

    Columns: ``doc_id``, ``keep_id`` (largest id of the group), ``group_size``, ``kept``,
    ``text_sha256``. A null text counts as empty. Repeated rows of one id share a result.
    Rows without an id never displace others; a group without any id has a null ``keep_id``
    and all of its rows stay. Other columns are not read. An empty table gives no rows.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    groups = (texts.groupBy(_hash(F.col("text")).alias("text_hash"), "text")
              .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
              .select("text_hash", F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size"))
    members = texts.select("doc_id", _hash(F.col("text")).alias("text_hash"),
                           F.sha2("text", 256).alias("text_sha256"))
    return (members.join(groups, ["text_hash", "text_sha256"])
            .select("doc_id", "keep_id", "group_size",
                    F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"))


def unique_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row for each distinct text: the one with the largest id.

    All columns are kept. A null text counts as empty; of repeated rows one stays.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    best = F.max_by(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != text_col]), F.struct(id_col))
    groups = docs.groupBy(_hash(text).alias("_hash"), text.alias("_text")).agg(
        best.alias("_row"), F.max(F.col(text_col).isNotNull()).alias("_has_text"))
    columns = [F.when(F.col("_has_text"), F.col("_text")).alias(c) if c == text_col
               else F.col("_row").getField(c).alias(c) for c in docs.columns]
    return groups.select(*columns)


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of equal texts over the whole ``documents`` table."""
    return duplicate_groups(table(spark, data_dir, "documents"))
