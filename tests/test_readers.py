"""Readers round-trip what the writers produce."""

import json
import os

from pyspark.sql import Row
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerotrace.functions.columns import null_if_sentinel
from aerotrace.functions.geometry import make_point, point_xy
from aerotrace.operators import geo, traffic
from aerotrace.sources.tables import read_csv, read_geojson_regions


def test_geojson_feature_collection_regions(spark, scratch):
    # made-up boundary file for the test, spread over several lines
    doc = {"type": "FeatureCollection", "features": [
        {"type": "Feature", "properties": {"region_id": "7", "name": "Alpha Land", "postal": "AL"},
         "geometry": {"type": "Polygon", "coordinates": [[[0, 0], [4, 0], [4, 4], [0, 4], [0, 0]]]}},
        {"type": "Feature", "properties": {"region_id": "8", "name": "Beta", "postal": "BE"},
         "geometry": {"type": "MultiPolygon", "coordinates": [[[[5, 0], [6, 0], [6, 1], [5, 0]]]]}},
    ]}
    path = os.path.join(scratch, "regions.geojson")
    with open(path, "w") as fh:
        json.dump(doc, fh, indent=2)
    regions = geo.load_state_shapes(read_geojson_regions(spark, path))
    got = {r.region_id: (r.name, r.parts, r.max_lon) for r in regions.collect()}
    assert got == {7: ("Alpha Land", 1, 4.0), 8: ("Beta", 1, 6.0)}
    points = spark.createDataFrame([Row(k="in", x=1.0, y=1.0), Row(k="out", x=9.0, y=9.0)])
    states = {r.k: r.state for r in geo.assign_regions(points, regions, "x", "y").collect()}
    assert states == {"in": "Alpha Land", "out": None}


def test_repair_totals_read_back_from_csv(spark, scratch):
    path = os.path.join(scratch, "totals.csv")
    with open(path, "w") as fh:
        fh.write("airport,origin_count,dest_count,total_flights\n")
        fh.write("AAA,3,,\nBBB,,2,\nORIGIN,,,\nDEST,,,\nCCC,1.0,1.0,2.0\n")
    schema = "airport string, origin_count double, dest_count double, total_flights double"
    repaired = traffic.repair_airport_totals(read_csv(spark, path, schema))
    got = {r.airport: (r.origin_count, r.dest_count, r.total_flights) for r in repaired.collect()}
    assert got == {"AAA": (3, 0, 3), "BBB": (0, 2, 2), "CCC": (1, 1, 2)}


def test_point_helpers_and_sentinel(spark):
    df = spark.createDataFrame([(1.5, 2.5, -1.0), (3.0, 4.0, 7.0)], "lon double, lat double, v double")
    p = df.select(make_point("lon", "lat").alias("p"), null_if_sentinel("v").alias("v"))
    x, y = point_xy("p")
    rows = p.select(x.alias("x"), y.alias("y"), "v").orderBy("x").collect()
    assert [(r.x, r.y, r.v) for r in rows] == [(1.5, 2.5, None), (3.0, 4.0, 7.0)]
    assert p.filter(F.col("v").isNull()).count() == 1


def test_airport_location_features(spark, small_dir):
    from aerotrace.plans import ingest, reports

    features = ingest.airport_location_features(spark, small_dir).collect()
    assert len(features) == reports.airport_locations(spark, small_dir).count()
    first = json.loads(features[0].feature)
    assert first["type"] == "Feature" and "airport" in first["properties"]
