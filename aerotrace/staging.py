"""Intermediate results as tables on the storage that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from aerotrace.session import ensure_checkpoint_dir


def new_folder(spark: SparkSession, purpose: str) -> str:
    """Path of a folder that does not exist yet, on shared storage."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def keep(frame: DataFrame, purpose: str) -> DataFrame:
    """Compute ``frame`` once, as a Parquet table on shared storage, and read it
    back.  Later steps then neither repeat the work nor depend on the disk of an
    executor that may be lost, and each reads only its own columns."""
    spark = frame.sparkSession
    path = new_folder(spark, purpose)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)
