"""Sketch estimates against exact answers; clusters against brute force."""

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from pyspark.sql import functions as F

from aerotrace.operators import clusters
from aerotrace.plans import reports, sketches


def test_distinct_routes_within_five_percent(spark, odd_dir):
    flights = reports.study_period_flights(spark, odd_dir)
    exact = dict(
        flights.groupBy("month_index")
        .agg(F.count_distinct("origin", "dest").alias("n"))
        .collect()
    )
    got = dict(sketches.approx_distinct_routes_per_month(spark, odd_dir).collect())
    assert set(got) == set(exact)
    for month, n in exact.items():
        assert abs(got[month] - n) <= 0.05 * n


def test_delay_quantiles_rank_error(spark, odd_dir):
    flights = reports.current_flight_rows(spark, odd_dir).filter(
        F.col("carrier").isNotNull() & F.col("arr_delay").isNotNull()
    )
    values = {}
    for r in flights.select("carrier", "arr_delay").collect():
        values.setdefault(r.carrier, []).append(r.arr_delay)
    got = sketches.approx_arrival_delay_quantiles(spark, odd_dir).collect()
    assert {r.carrier for r in got} == set(values)
    for r in got:
        vals = values[r.carrier]
        n = len(vals)
        assert r.n == n
        for q, v in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
            below = sum(1 for x in vals if x <= v)
            above = sum(1 for x in vals if x >= v)
            assert below >= (q - 0.01) * n and above >= (1 - q - 0.01) * n


def _brute_dbscan(points, eps, min_points):
    ids = sorted(points)
    near = {a: [b for b in ids if math.dist(points[a], points[b]) <= eps] for a in ids}
    core = {a for a in ids if len(near[a]) >= min_points}
    label = {}
    for a in sorted(core):
        if a in label:
            continue
        stack, comp = [a], set()
        while stack:
            p = stack.pop()
            if p in comp:
                continue
            comp.add(p)
            stack += [q for q in near[p] if q in core and q not in comp]
        for p in comp:
            label[p] = min(comp)
    out = {}
    for a in ids:
        if a in core:
            out[a] = label[a]
        else:
            cand = [label[b] for b in near[a] if b in core]
            out[a] = min(cand) if cand else None
    return out


def test_density_clusters_match_brute_force(spark):
    # made-up coordinates for the test: two dense groups, a bridge point and
    # isolated points, including points on cell edges
    pts = {
        "a1": (0.0, 0.0), "a2": (0.5, 0.0), "a3": (0.0, 0.5), "a4": (0.5, 0.5),
        "b1": (5.0, 5.0), "b2": (5.4, 5.0), "b3": (5.0, 5.4), "b4": (6.0, 5.0),
        "c1": (1.5, 0.0), "z1": (20.0, 20.0), "z2": (-7.0, 3.0),
    }
    df = spark.createDataFrame([(k, x, y) for k, (x, y) in pts.items()], "id string, x double, y double")
    got = {r.id: r.cluster for r in clusters.density_clusters(df, "id", "x", "y", 1.0, 3).collect()}
    assert got == _brute_dbscan(pts, 1.0, 3)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.integers(0, 12), st.integers(0, 12)), min_size=1, max_size=40),
       st.sampled_from([1.0, 1.5, 2.5]), st.integers(2, 4))
def test_density_clusters_random_points(spark, coords, eps, min_points):
    # made-up points on a half-unit lattice, with repeats, for the test
    pts = {f"p{i:02d}": (x / 2, y / 2) for i, (x, y) in enumerate(coords)}
    df = spark.createDataFrame([(k, x, y) for k, (x, y) in pts.items()], "id string, x double, y double")
    got = {r.id: r.cluster for r in clusters.density_clusters(df, "id", "x", "y", eps, min_points).collect()}
    assert got == _brute_dbscan(pts, eps, min_points)


def test_kmeans_assigns_every_located_airport(spark, small_dir):
    out = sketches.airport_location_clusters(spark, small_dir, k=4)
    rows = out.collect()
    assert len(rows) == spark.read.parquet(f"{small_dir}/airports.parquet").count()
    for r in rows:
        located = r.latitude is not None and r.longitude is not None
        assert (r.cluster is not None) == located
        if located:
            assert 0 <= r.cluster < 4
