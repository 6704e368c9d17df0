"""Readers and writers for the job tables.

Tables are Parquet files or folders named ``<name>.parquet`` under a data folder. Readers
always apply the declared schema; writers produce Parquet folders (or headered CSV for the
report sink) and never delete anything they did not create.
"""

from __future__ import annotations

import datetime as _dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from featureworks.sources.schemas import schema_of


def table_path(data_dir: str, table: str) -> str:
    return os.path.join(data_dir, f"{table}.parquet")


def read_table(spark: SparkSession, data_dir: str, table: str,
               schema: T.StructType | None = None) -> DataFrame:
    """Read ``<data_dir>/<table>.parquet`` with its declared schema.

    Column pruning and filters of the caller reach the Parquet scan, so a job that needs
    two columns reads two columns.
    """
    return spark.read.schema(schema or schema_of(table)).parquet(table_path(data_dir, table))


def read_stream(spark: SparkSession, data_dir: str, table: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Read ``<data_dir>/<table>.parquet`` as a stream.

    If the table is a folder, every new file in it is an arrival. If it is a single file, the
    stream has that file only.
    """
    reader = spark.readStream.schema(schema_of(table))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(data_dir, table))
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.getFileStatus(path).isDirectory():
        return reader.parquet(table_path(data_dir, table))
    return reader.option("pathGlobFilter", f"{table}.parquet").parquet(data_dir)


def write_table(df: DataFrame, path: str, mode: str = "overwrite",
                partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a Parquet table at ``path`` and return the path."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def csv_scan(spark: SparkSession, path: str, schema: T.StructType | None = None,
             multiline: bool = False) -> DataFrame:
    """Read a headered CSV file or folder.

    With a schema the types are declared; without one they are inferred. Quoted fields may
    hold commas, quotes and (with ``multiline``) newlines.
    """
    reader = (spark.read.option("header", "true").option("escape", '"')
              .option("multiLine", "true" if multiline else "false"))
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", "true")
    return reader.csv(path)


def csv_sink_monthly(df: DataFrame, out_dir: str, run_date: _dt.date) -> str:
    """Write ``df`` as headered CSV named ``output_<MonthName>.csv`` under ``out_dir``.

    The name carries the month of ``run_date`` (the report's convention). The output is a
    folder of CSV parts. Leading and trailing blanks are kept, and empty strings stay
    distinguishable from nulls, so the table reads back unchanged.
    """
    name = f"output_{run_date.strftime('%B')}.csv"
    path = os.path.join(out_dir, name)
    (df.write.mode("overwrite")
       .option("header", "true").option("escape", '"')
       .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
       .option("emptyValue", '""')
       .csv(path))
    return path
