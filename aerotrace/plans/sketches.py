"""Approximate statistics and airport clustering jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerotrace.operators import clusters, sketches
from aerotrace.plans.reports import current_flight_rows, study_period_flights
from aerotrace.sources.tables import load_airports


def approx_distinct_routes_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.approx_distinct_routes_per_month(study_period_flights(spark, tables_dir))


def approx_arrival_delay_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.approx_arrival_delay_quantiles(current_flight_rows(spark, tables_dir))


AIRPORT_ROW = ["airport_code", "airport_name", "latitude", "longitude"]


def airport_location_clusters(
    spark: SparkSession, tables_dir: str, k: int = 8
) -> DataFrame:
    """Every airport row with a k-means cluster of its coordinates (null
    when it has none)."""
    airports = load_airports(spark, tables_dir).select(*AIRPORT_ROW)
    return clusters.kmeans_clusters(airports, "longitude", "latitude", k=k).select(
        *AIRPORT_ROW, F.col("cluster").cast("int").alias("cluster")
    )


def airport_density_clusters(
    spark: SparkSession, tables_dir: str, eps: float = 2.0, min_points: int = 4
) -> DataFrame:
    """Every airport row with its density cluster; isolated airports (and
    those without coordinates) are noise with a null cluster.  A cluster is
    named by the smallest row key of its core airports."""
    airports = load_airports(spark, tables_dir).select(*AIRPORT_ROW)
    keyed = airports.withColumn(
        "row_key",
        F.concat_ws("|", "airport_code", "airport_name",
                    F.col("latitude").cast("string"), F.col("longitude").cast("string")),
    )
    found = clusters.density_clusters(keyed, "row_key", "longitude", "latitude", eps, min_points)
    return found.select(*AIRPORT_ROW, "cluster", "is_core", "is_noise")
