"""State boundaries and airport-to-state assignment.

The spatial join is an equi-join on grid cells: each region is listed once
per cell its bounding box touches, each point falls in one cell, and only
(point, region) pairs that share a cell run the exact polygon test.  Nothing
is compared all-against-all, and the join strategy (broadcast or shuffle)
is left to the planner, which measures both sides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerotrace.functions.geometry import region_contains

POLYGON_SCHEMA = "struct<type:string,coordinates:array<array<array<double>>>>"
MULTIPOLYGON_SCHEMA = "struct<type:string,coordinates:array<array<array<array<double>>>>>"

# Grid cell size in degrees for the spatial join.
CELL_DEGREES = 2.0


def parse_polygons(geometry: Column) -> Column:
    """GeoJSON Polygon or MultiPolygon text as MultiPolygon coordinates."""
    kind = F.get_json_object(geometry, "$.type")
    poly = F.from_json(geometry, POLYGON_SCHEMA).getField("coordinates")
    multi = F.from_json(geometry, MULTIPOLYGON_SCHEMA).getField("coordinates")
    return F.when(kind == "Polygon", F.array(poly)).when(kind == "MultiPolygon", multi)


def _all_coordinates(polygons: Column, axis: int) -> Column:
    return F.flatten(
        F.transform(
            polygons,
            lambda part: F.flatten(
                F.transform(part, lambda ring: F.transform(ring, lambda p: F.get(p, axis)))
            ),
        )
    )


def load_state_shapes(shapes: DataFrame) -> DataFrame:
    """Regions with nested polygon arrays, part and hole counts, bounding box."""
    parsed = shapes.withColumn("polygons", parse_polygons(F.col("geometry")))
    lons = _all_coordinates(F.col("polygons"), 0)
    lats = _all_coordinates(F.col("polygons"), 1)
    return parsed.select(
        "region_id",
        "name",
        "postal",
        "polygons",
        F.size("polygons").alias("parts"),
        F.aggregate("polygons", F.lit(0), lambda acc, part: acc + F.size(part) - 1).alias("holes"),
        F.array_min(lons).alias("min_lon"),
        F.array_min(lats).alias("min_lat"),
        F.array_max(lons).alias("max_lon"),
        F.array_max(lats).alias("max_lat"),
    )


def _cell(value: Column, size: float) -> Column:
    return F.floor(value / F.lit(size)).cast("bigint")


def region_cells(regions: DataFrame, cell: float = CELL_DEGREES) -> DataFrame:
    """One row per (region, grid cell touched by its bounding box)."""
    return regions.select(
        "region_id", "name", "polygons",
        F.explode(F.sequence(_cell(F.col("min_lon"), cell), _cell(F.col("max_lon"), cell))).alias("cx"),
        _cell(F.col("min_lat"), cell).alias("_y0"),
        _cell(F.col("max_lat"), cell).alias("_y1"),
    ).select(
        "region_id", "name", "polygons", "cx",
        F.explode(F.sequence("_y0", "_y1")).alias("cy"),
    )


def assign_regions(
    points: DataFrame,
    regions: DataFrame,
    x_col: str,
    y_col: str,
    cell: float = CELL_DEGREES,
) -> DataFrame:
    """Every point row with ``region_id`` and ``state`` of the region that
    strictly contains it (highest region_id if several; null if none).

    ``points`` rows must be distinct; they are kept one for one.
    """
    keys = points.columns
    pts = points.withColumns({"_cx": _cell(F.col(x_col), cell), "_cy": _cell(F.col(y_col), cell)})
    cells = region_cells(regions, cell)
    cond = (
        (pts["_cx"] == cells["cx"])
        & (pts["_cy"] == cells["cy"])
        & region_contains(cells["polygons"], pts[x_col], pts[y_col])
    )
    matched = pts.join(cells, cond, "left")
    best = F.max_by(F.struct("region_id", "name"), F.col("region_id"))
    return matched.groupBy(*keys).agg(best.alias("_best")).select(
        *keys,
        F.col("_best.region_id").alias("region_id"),
        F.col("_best.name").alias("state"),
    )


def assign_airport_states(airports: DataFrame, regions: DataFrame) -> DataFrame:
    assigned = assign_regions(airports, regions, "longitude", "latitude")
    return assigned.select(
        "airport_code", "airport_name", "latitude", "longitude", "region_id", "state"
    )
