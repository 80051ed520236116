"""Validity dates of airport codes, cities and states."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def airport_history(flights: DataFrame) -> DataFrame:
    """Versions of each airport's details by its stable id.

    ``flights`` are current flights with ``origin_state_abr`` and
    ``dest_state_abr``.  The latest source line of a date tells an airport's details
    on it.  A version lasts as long as flight dates agree on them.
    """
    named = [F.struct(
        F.col(f"{end}_airport_id").alias("airport_id"),
        F.struct(F.col(end).alias("code"), F.col(f"{end}_city_name").alias("city"),
                 F.col(f"{end}_state_abr").alias("state")).alias("details"),
        F.lit(end == "origin").alias("departing"),
    ) for end in ("origin", "dest")]
    ends = flights.select("fl_date", "src_file", "src_line", F.inline(F.array(*named)))
    days = ends.groupBy("airport_id", "fl_date").agg(
        F.max_by("details", F.struct("src_file", "src_line", "departing")).alias("details"))

    # One row per airport and date, whatever the number of flights.
    in_order = Window.partitionBy("airport_id").orderBy("fl_date")
    first = F.row_number().over(in_order) == 1
    starts = days.withColumn("starts", first | ~F.col("details").eqNullSafe(F.lag("details").over(in_order)))
    versions = starts.where("starts")
    return versions.select(
        "airport_id", F.row_number().over(in_order).alias("version"), "details.*",
        F.col("fl_date").alias("valid_from"), F.date_sub(F.lead("fl_date").over(in_order), 1).alias("valid_to"))
