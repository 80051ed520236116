"""Nearest neighbours on the globe.

Places are points on a unit sphere in space, dealt into cubes.  A place looks into its
own cube and those around it, which hold everything within one cube's width.  Once it has
enough neighbours within that distance none can be missing; the others look again with
cubes twice as wide, until a cube holds the globe.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerotrace.staging import keep

EARTH_KM = 6371.009
FIRST_WIDTH_KM = 100.0


def nearest_places(places: DataFrame, count: int = 5) -> DataFrame:
    """For each ``code`` the ``count`` nearest other codes: ``code``, ``rank`` from 1,
    ``near`` and ``distance_km`` along the surface, ties by code.

    ``places`` has ``code``, ``latitude`` and ``longitude``.  Rows without a position are
    left out.  A code with several positions counts with the nearest.
    """
    latitude, longitude = F.radians("latitude"), F.radians("longitude")
    points = keep(places.dropna(subset=["code", "latitude", "longitude"]).select(
        "code", (F.cos(latitude) * F.cos(longitude)).alias("x"), (F.cos(latitude) * F.sin(longitude)).alias("y"),
        F.sin(latitude).alias("z")).distinct(), "points")
    others = points.select(F.col("code").alias("near"), *(F.col(axis).alias(f"near_{axis}") for axis in "xyz"))
    around, width, found = F.array(*(F.lit(step) for step in (-1, 0, 1))), FIRST_WIDTH_KM / EARTH_KM, None
    looking, nearest = points, Window.partitionBy("code").orderBy("distance_km", "near")
    while found is None or not looking.isEmpty():
        cube = lambda name: F.floor(F.col(name) / width)
        asking, held = looking, others
        for axis in "xyz":
            asking = asking.withColumn(f"step_{axis}", F.explode(around)).withColumn(
                f"cube_{axis}", cube(axis) + F.col(f"step_{axis}")).drop(f"step_{axis}")
            held = held.withColumn(f"cube_{axis}", cube(f"near_{axis}"))
        apart = F.sqrt(sum(((F.col(axis) - F.col(f"near_{axis}")) ** 2 for axis in "xyz"), F.lit(0.0)))
        pairs = asking.join(held, ["cube_x", "cube_y", "cube_z"]).where("code <> near").groupBy("code", "near").agg(
            F.min(apart).alias("apart")).withColumn("distance_km", 2 * EARTH_KM * F.asin(F.least(F.col("apart") / 2, F.lit(1.0))))
        ranked = pairs.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= count)
        if width < 2:  # else every place has been looked at
            enough = F.count_if(F.col("apart") <= width).over(Window.partitionBy("code"))
            ranked = ranked.withColumn("within", enough).where(F.col("within") == count)
        ranked = keep(ranked.select("code", "rank", "near", "distance_km"), "nearest")
        found = ranked if found is None else found.unionByName(ranked)
        looking = keep(looking.join(ranked.select("code").distinct(), "code", "left_anti"), "looking") if width < 2 else looking.limit(0)
        width *= 2
    return found
