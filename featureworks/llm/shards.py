"""Globally shuffled training shards, written by a two-pass external shuffle.

The first pass scatters records into buckets by seeded hashes: the shard depends only on the
record's id and the number of shards, the bucket within it on a second hash. The number of
buckets follows from the total size, so each fits in a task's memory. The second pass
shuffles every bucket (Fisher-Yates, seeded) and writes it.

A record goes to the shard whose hash with its id is largest. Adding a shard therefore moves
only the records that the new shard wins; all others stay where they are.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featureworks.llm.storage import new_folder, table

#: Bytes that a record takes beside its text.
RECORD_OVERHEAD = 16


def record_size(text: Column) -> Column:
    """Size of a record: the UTF-8 bytes of its text, none for null, plus a fixed overhead."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + RECORD_OVERHEAD).cast("long")


def shard_of(key: Column, shards: int, seed: int = 0) -> Column:
    """Shard of a key among ``shards`` shards; a null key has a shard too."""
    bids = [F.struct(F.xxhash64(key, F.lit(seed), F.lit(s)).alias("bid"), F.lit(s).alias("shard"))
            for s in range(shards)]
    return (F.greatest(*bids) if shards > 1 else bids[0]).getField("shard")


def write_shards(docs: DataFrame, path: str, shards: int = 40, seed: int = 0, id_col: str = "doc_id",
                 text_col: str = "text", bucket_bytes: int = 16 << 20) -> DataFrame:
    """Write ``docs`` as shuffled shards under ``path`` and return the written table.

    Columns: ``shard``, ``slot`` (place in the shard, gapless from 0) and ``record``, a struct
    of all columns of ``docs``, whatever their names. The id decides the shard, the id and text the bucket in
    it. Every row is written once, repeated rows and rows without an id or text too. An empty table gives an empty table.
    """
    total = docs.agg(F.sum(record_size(F.col(text_col)))).first()[0] or 0
    buckets = max(1, math.ceil(total / shards / bucket_bytes))
    place = [shard_of(F.col(id_col), shards, seed).alias("shard"),
             F.pmod(F.xxhash64(F.lit(seed + 1), F.col(id_col), F.col(text_col)), F.lit(buckets)).cast("int").alias("bucket")]
    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (docs.select(*place).groupBy("shard", "bucket").agg(F.count("*").alias("n"))
              .select("shard", "bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start")))
    order = F.xxhash64(F.lit(seed + 2), F.col(f"record.`{id_col}`"))
    filled = (docs.select(*place, F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("record"))
              .repartition(shards * buckets, "shard", "bucket")
              .groupBy("shard", "bucket")
              .agg(F.sort_array(F.collect_list(F.struct(order.alias("order"), "record"))).alias("records")))
    shuffled = (filled.join(starts, ["shard", "bucket"])
                .select("shard", "start", F.posexplode(F.shuffle("records", seed)).alias("place", "entry"))
                .select("shard", (F.col("start") + F.col("place")).alias("slot"), "entry.record"))
    shuffled.write.partitionBy("shard").parquet(path)
    written = docs.sparkSession.read.schema(shuffled.schema).parquet(path)
    return written.select("shard", "slot", "record")


def document_shards(spark: SparkSession, data_dir: str, shards: int = 40, seed: int = 0) -> DataFrame:
    """Write the whole ``documents`` table as shards and list where each document lies."""
    out = write_shards(table(spark, data_dir, "documents"), new_folder(spark, "shards"), shards, seed)
    doc_id, text = F.col("record.doc_id"), F.col("record.text")
    return out.select(doc_id.alias("doc_id"), record_size(text).alias("size"),
                      F.crc32(F.coalesce(text, F.lit(""))).alias("text_crc32"), F.lit("key").alias("law"),
                      "shard", "slot", shard_of(doc_id, shards + 1, seed).alias("grown_shard"))
