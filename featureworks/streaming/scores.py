"""Accuracy per model run, maintained from a stream of scored rows.

Rows are deduplicated on (run_id, row_id) in streaming state, so a row that arrives twice
counts once, and counts per run are kept by a streaming aggregation. Each micro-batch
writes the complete per-run table as a snapshot named by the batch id; the checkpoint
restores both states after a restart, so rows are neither lost nor counted twice.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureworks.functions.rounding import round_half_even
from featureworks.session import job_folder
from featureworks.sources.tables import read_stream


def counts_per_run(rows: DataFrame) -> DataFrame:
    scored = rows.dropDuplicates(["run_id", "row_id"]).where(
        F.col("label").isNotNull() & F.col("prediction").isNotNull())
    return scored.groupBy("run_id").agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.sum(F.when(F.col("label").cast("double") == F.col("prediction"), 1).otherwise(0)).cast("long").alias("hits"))


def run_stream_accuracy(spark: SparkSession, source_dir: str, root: str, checkpoint: str,
                        max_files_per_trigger: int | None = 1000) -> DataFrame:
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(root, f"batch={batch_id:08d}"))

    stream = read_stream(spark, source_dir, "model_scores", max_files_per_trigger=max_files_per_trigger)
    query = (counts_per_run(stream).writeStream.outputMode("complete").foreachBatch(write)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return latest_accuracy(spark, root)


def latest_accuracy(spark: SparkSession, root: str) -> DataFrame:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    done = sorted(s.getPath().getName() for s in fs.listStatus(path)
                  if s.getPath().getName().startswith("batch=")
                  and fs.exists(jvm.org.apache.hadoop.fs.Path(s.getPath(), "_SUCCESS")))
    counts = spark.read.parquet(os.path.join(root, done[-1]))
    return counts.select("run_id", "rows", round_half_even(F.col("hits") / F.col("rows"), 4).alias("accuracy"))


def model_scores_stream_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process what has arrived since the last run and return the whole result."""
    root = job_folder(spark, "model_scores_stream_accuracy", data_dir)
    return run_stream_accuracy(spark, data_dir, os.path.join(root, "counts"), os.path.join(root, "progress"))
