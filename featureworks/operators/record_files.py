"""Training records in files that trainers read front to back.

Every trainer has a shard. Its records lie in Parquet files below ``<side>/<shard>``, sorted within each file
and from one file name to the next, so a trainer that lists its folder and reads on gets ready-made batches.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Files of one table at most: their numbers have five digits, and their names must sort like them.
MAX_FILES = 99_999


def write_record_files(records: DataFrame, path: str, folders: Sequence[str], order: Sequence[str], rows: int,
                       rows_per_file: int = 1_000_000) -> None:
    """Write ``records`` below ``path``: a folder for each value of ``folders``, in the order of ``order``.

    ``rows`` is about the number of records and decides how many files there are. Spark samples the keys
    to give every task an equally long run of them, whatever the sizes of the folders. No record
    moves twice, and no file holds records of two folders.
    """
    keys = [*folders, *order]
    runs = min(MAX_FILES, max(1, math.ceil(rows / rows_per_file)))
    (records.repartitionByRange(runs, *keys).sortWithinPartitions(*keys)
     .write.partitionBy(*folders).parquet(path))


def read_record_files(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """``columns`` of the written records, with the ``file`` (below ``path``) and ``position`` (from 1) of each."""
    name = F.regexp_extract("_metadata.file_path", r"((?:[^/=]+=[^/]*/)*[^/]+)$", 1)
    place = F.col("_metadata.row_index") + 1
    return spark.read.parquet(path).select(name.alias("file"), place.alias("position"), *columns)
