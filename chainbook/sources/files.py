"""Folders in any storage that Spark reads: questions about them, and new ones for intermediate tables."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession


def _located(spark: SparkSession, path: str):
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path, hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    hadoop_path, fs = _located(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    hadoop_path, fs = _located(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def partitioned_by(spark: SparkSession, path: str, column: str) -> bool:
    """Whether ``path`` is a folder of ``column=value`` folders."""
    hadoop_path, fs = _located(spark, path)
    if not fs.exists(hadoop_path):
        return False
    return any(status.getPath().getName().startswith(f"{column}=") for status in fs.listStatus(hadoop_path))


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder for job output under the session's shared checkpoint folder."""
    base = spark.sparkContext.getCheckpointDir()
    if base is None:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder, or pass output paths explicitly")
    return os.path.join(base, f"{purpose}-{uuid.uuid4().hex}")


def stored(df: DataFrame, purpose: str = "rows") -> DataFrame:
    """``df`` written to the session's shared checkpoint folder and read again.

    It cuts the lineage as a checkpoint does.  Spark also learns the real size
    of the rows, which keeps its estimates right in loops of joins.
    """
    folder = scratch_folder(df.sparkSession, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
