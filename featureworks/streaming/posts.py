"""Post features computed as posts arrive.

Both post tables are read as streams; each post is cleaned and measured on its own (the
lexicons are embedded in the plan, so no state or join is needed), posts delivered twice
are dropped by streaming deduplication on the id, and rows are appended to a Parquet
feature table whose commit log makes the output exactly-once across restarts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureworks.plans.posts import lexicon, text_features
from featureworks.session import job_folder
from featureworks.sources.tables import read_stream


def post_feature_stream(spark: SparkSession, source_dir: str, lexicon_dir: str,
                        max_files_per_trigger: int | None = 1000) -> DataFrame:
    lex = lexicon(spark, lexicon_dir)
    if not lex.inline:
        raise ValueError("streaming features need lexicons small enough to embed")
    train = read_stream(spark, source_dir, "post_train", max_files_per_trigger).withColumn("side", F.lit("train"))
    test = (read_stream(spark, source_dir, "post_test", max_files_per_trigger).withColumn("target", F.lit(None).cast("int"))
            .withColumn("side", F.lit("test")))
    return text_features(train.unionByName(test).dropDuplicates(["id"]), lex)


def run_post_features(spark: SparkSession, source_dir: str, lexicon_dir: str, table: str, checkpoint: str,
                      max_files_per_trigger: int | None = 1000) -> DataFrame:
    stream = post_feature_stream(spark, source_dir, lexicon_dir, max_files_per_trigger)
    query = (stream.writeStream.format("parquet").option("path", table).option("checkpointLocation", checkpoint)
             .outputMode("append").trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.parquet(table)


def post_stream_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process what has arrived since the last run and return the whole result."""
    root = job_folder(spark, "post_stream_features", data_dir)
    return run_post_features(spark, data_dir, data_dir, os.path.join(root, "features"), os.path.join(root, "progress"))
