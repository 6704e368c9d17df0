"""Intermediate tables in the folder that the driver and all executors share."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureworks.session import checkpoint_dir


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``<data_dir>/<name>.parquet``, a file or a folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def new_folder(spark: SparkSession, name: str) -> str:
    """A path for a new table in the shared checkpoint folder."""
    return os.path.join(checkpoint_dir(spark), f"{name}-{uuid.uuid4().hex}")


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet to the shared folder and read again.

    Later steps read the files, so they neither repeat the work nor depend on executors
    that may be lost.
    """
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(keys: DataFrame, rows: int = 500_000) -> DataFrame:
    """``keys``, a written table of narrow rows, to be joined with texts.

    Up to ``rows`` rows, some 50 MB, every executor gets a copy, so no text moves. Beyond, Spark chooses the join.
    """
    return F.broadcast(keys) if keys.count() <= rows else keys
