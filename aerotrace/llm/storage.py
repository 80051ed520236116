"""Reading corpus tables, and removing rows by key."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerotrace.sources.tables import table_path
from aerotrace.staging import keep

MOST_BROADCAST = 1_000_000


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """``table``, a stored one, marked for a copy on every worker if it has at most
    ``MOST_BROADCAST`` rows.  A join with a larger one shuffles both sides."""
    return F.broadcast(table) if table.count() <= MOST_BROADCAST else table


def without_keys(frame: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Rows of ``frame`` whose ``key`` is not in ``keys``."""
    return frame.join(broadcast_if_small(keep(keys.select(key).distinct(), "keys")), key, "left_anti")
