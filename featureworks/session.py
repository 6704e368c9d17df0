"""Session-level settings shared by the jobs: where checkpoints and output tables live."""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import SparkSession

OUTPUT_DIR_KEY = "spark.featureworks.outputDir"


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster.

    It is read from ``spark.checkpoint.dir`` (or the context's checkpoint directory). In local
    mode a folder under the SQL warehouse directory stands in when neither is set.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if not conf_dir:
        if not sc.master.split("[")[0] == "local":
            raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        conf_dir = os.path.join(_strip_scheme(spark.conf.get("spark.sql.warehouse.dir")), "_checkpoints")
    sc.setCheckpointDir(conf_dir)
    return sc.getCheckpointDir() or conf_dir


def output_root(spark: SparkSession) -> str:
    """Root folder for tables the jobs write (clean rows, quarantines, models, features)."""
    root = spark.conf.get(OUTPUT_DIR_KEY, None)
    if not root:
        root = os.path.join(_strip_scheme(spark.conf.get("spark.sql.warehouse.dir")), "featureworks")
    return root


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the output root."""
    return os.path.join(output_root(spark), job, uuid.uuid4().hex[:12])


def job_folder(spark: SparkSession, job: str, source: str) -> str:
    """The folder in which ``job`` keeps its tables and progress for one ``source`` folder.

    Every run finds the same folder, so a job resumes where its last run ended.
    """
    return os.path.join(output_root(spark), job, hashlib.sha256(source.rstrip("/").encode()).hexdigest()[:16])


def _strip_scheme(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def materialize(df):
    """Write ``df`` once to the shared checkpoint folder and continue from the written
    copy. Used where several branches of one plan read the same expensive input, so it
    is computed once, and its lineage is cut so a lost executor does not recompute it."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df):
    """Like ``materialize``, but as a Parquet table, so that later steps read only the columns
    they use. For wide rows of which most steps need little more than the key."""
    path = os.path.join(checkpoint_dir(df.sparkSession), f"stored-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
