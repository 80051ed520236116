"""Geometry and graph operators against hand-checked answers and a
brute-force check of state assignment."""

import json
import os

from pyspark.sql import Row
from pyspark.sql import functions as F

from aerotrace.operators import geo, graph
from aerotrace.plans import network
from aerotrace.sources.tables import load_airports, load_state_shapes


def _square(x0, y0, x1, y1):
    return [[x0, y0], [x1, y0], [x1, y1], [x0, y1], [x0, y0]]


def test_point_in_region_hole_island_and_boundary(spark):
    geometry = json.dumps({
        "type": "MultiPolygon",
        "coordinates": [
            [_square(0, 0, 10, 10), _square(4, 4, 6, 6)],
            [_square(20, 0, 22, 2)],
        ],
    })
    shapes = spark.createDataFrame(
        [Row(region_id=1, name="R", postal="RR", geometry=geometry)]
    )
    regions = geo.load_state_shapes(shapes)
    meta = regions.select("parts", "holes", "min_lon", "max_lon").first()
    assert (meta.parts, meta.holes, meta.min_lon, meta.max_lon) == (2, 1, 0.0, 22.0)
    inside = [(1.0, 1.0), (1.0, 4.0), (21.0, 1.0)]
    outside = [(5.0, 5.0), (0.0, 5.0), (4.0, 5.0), (10.0, 10.0), (15.0, 1.0)]
    points = spark.createDataFrame(
        [Row(code=f"p{i}", x=x, y=y) for i, (x, y) in enumerate(inside + outside)]
    )
    got = {
        r.code: r.region_id
        for r in geo.assign_regions(points, regions, "x", "y").collect()
    }
    assert [got[f"p{i}"] for i in range(len(inside))] == [1, 1, 1]
    assert [got[f"p{i}"] for i in range(len(inside), len(inside) + len(outside))] == [None] * 5


def test_polygon_text_is_read_as_one_part(spark):
    shapes = spark.createDataFrame([
        Row(region_id=3, name="P", postal="PP",
            geometry='{"type":"Polygon","coordinates":[[[0,0],[2,0],[2,2],[0,0]]]}'),
        Row(region_id=4, name="M", postal="MM",
            geometry='{ "type" : "MultiPolygon", "coordinates" : [ [ [ [0,0],[2,0],[2,2],[0,0] ] ] ] }'),
    ])
    rows = geo.load_state_shapes(shapes).orderBy("region_id").collect()
    assert rows[0].polygons == rows[1].polygons
    assert rows[0].parts == 1 and rows[0].holes == 0


def _crossings(ring, x, y):
    n = 0
    for (x1, y1), (x2, y2) in zip(ring, ring[1:]):
        if (y1 > y) != (y2 > y):
            if x < x1 + (y - y1) * (x2 - x1) / (y2 - y1):
                n += 1
    return n


def _on(ring, x, y):
    for (x1, y1), (x2, y2) in zip(ring, ring[1:]):
        cross = (x2 - x1) * (y - y1) - (y2 - y1) * (x - x1)
        if cross == 0 and min(x1, x2) <= x <= max(x1, x2) and min(y1, y2) <= y <= max(y1, y2):
            return True
    return False


def _contains(polygons, x, y):
    for part in polygons:
        outer, holes = part[0], part[1:]
        if _crossings(outer, x, y) % 2 == 1 and not _on(outer, x, y):
            if all(_crossings(h, x, y) % 2 == 0 and not _on(h, x, y) for h in holes):
                return True
    return False


def test_airport_states_match_brute_force(spark, small_dir):
    regions = geo.load_state_shapes(load_state_shapes(spark, small_dir)).collect()
    airports = load_airports(spark, small_dir).collect()
    expected = {}
    for a in airports:
        best = None
        if a.latitude is not None and a.longitude is not None:
            for r in regions:
                if _contains(r.polygons, a.longitude, a.latitude):
                    if best is None or r.region_id > best[0]:
                        best = (r.region_id, r.name)
        expected[(a.airport_code, a.airport_name)] = best
    got = network.assign_airport_states(spark, small_dir).collect()
    assert len(got) == len(airports)
    for r in got:
        exp = expected[(r.airport_code, r.airport_name)]
        assert (None if r.region_id is None else (r.region_id, r.state)) == exp


def _fixture_graph(spark):
    edges = spark.createDataFrame(
        [("a1", "a2", 5), ("a1", "b1", 2), ("a2", "b1", 3), ("b1", "a1", 4),
         ("b1", "c1", 1), ("d1", "a2", 1)],
        "src string, dst string, weight bigint",
    )
    attributes = spark.createDataFrame(
        [(v, 0.0, 0.0, v[0]) for v in ["a1", "a2", "b1", "c1", "d1"]],
        "id string, x double, y double, state string",
    )
    merges = spark.createDataFrame([], "keep_code string, merge_code string")
    return edges, attributes, merges


def test_contraction_and_scores(spark):
    edges, attributes, merges = _fixture_graph(spark)
    mapping = graph.contraction_map(graph.graph_vertices(edges), attributes, merges)
    contracted = graph.contract(edges, mapping)
    got = {(r.src, r.dst): r.weight for r in contracted.collect()}
    assert got == {("a1", "a1"): 5, ("a1", "b1"): 5, ("b1", "a1"): 4,
                   ("b1", "c1"): 1, ("d1", "a1"): 1}
    scores = {r.source: (r.score, r.reachable)
              for r in graph.connectivity_scores(graph.hop_distances(contracted)).collect()}
    assert scores["a1"] == (1.0, 3)
    assert abs(scores["b1"][0] - 2 / 3) < 1e-12 and scores["b1"][1] == 3
    assert scores["c1"] == (0.0, 1)
    assert scores["d1"] == (1.5, 4)


def test_merge_list_folds_a_vertex_into_its_keep_code(spark):
    edges = spark.createDataFrame(
        [("x1", "y1", 2), ("z9", "x1", 3)], "src string, dst string, weight bigint"
    )
    attributes = spark.createDataFrame(
        [("x1", 0.0, 0.0, "X"), ("y1", 0.0, 0.0, "Y"), ("z9", 0.0, 0.0, None)],
        "id string, x double, y double, state string",
    )
    merges = spark.createDataFrame([("y1", "z9")], "keep_code string, merge_code string")
    mapping = graph.contraction_map(graph.graph_vertices(edges), attributes, merges)
    got = {(r.src, r.dst, r.src_state, r.dst_state): r.weight
           for r in graph.contract(edges, mapping).collect()}
    assert got == {("x1", "y1", "X", "Y"): 2, ("y1", "x1", "Y", "X"): 3}


def test_quantile_classes(spark):
    for values, classes in [
        ([1, 2, 3, 4, 5, 6, 7], [0, 0, 1, 2, 3, 4, 5]),
        ([1, 1, 1, 1, 2, 3, 10], [0, 0, 0, 0, 1, 2, 3]),
    ]:
        df = spark.createDataFrame([(i, float(v)) for i, v in enumerate(values)], "i int, v double")
        got = [r.quantile_class for r in graph.quantile_classes(df, "v").orderBy("i").collect()]
        assert got == classes


def test_min_max_scale_all_equal_gives_null(spark):
    df = spark.createDataFrame([("a", 2.0), ("b", 2.0)], "k string, v double")
    assert [r.s for r in graph.min_max_scale(df, "v", "s").collect()] == [None, None]


def test_ranked_top_k(spark):
    df = spark.createDataFrame([(f"s{i:02d}", float(i % 4)) for i in range(15)], "state string, score double")
    top = graph.ranked(df, [F.col("score"), F.col("state")], 10).orderBy("rank").collect()
    assert [r.rank for r in top] == list(range(1, 11))
    assert [r.state for r in top[:4]] == ["s00", "s04", "s08", "s12"]


def test_network_text_of_a_small_graph(spark):
    edges, _, _ = _fixture_graph(spark)
    vertices = spark.createDataFrame(
        [("a1", -70.123456, 40.5, "Alpha"), ("a2", None, None, None), ("b1", 1.0, 2.0, "Beta Land"),
         ("c1", 3.0, 4.0, None), ("d1", None, None, "Delta")],
        "id string, x double, y double, state string",
    )
    lines = graph.network_lines(vertices, edges).orderBy("line_no").collect()
    assert [r.line_no for r in lines] == list(range(1, 14))
    assert [r.line for r in lines] == [
        "*vertices 5", '1 "a1" -70.123456 40.5 state "Alpha"', '2 "a2"', '3 "b1" 1.0 2.0 state "Beta Land"',
        '4 "c1" 3.0 4.0', '5 "d1" state "Delta"',
        "*arcs", "1 2 5", "1 3 2", "2 3 3", "3 1 4", "3 4 1", "5 2 1"]


def test_importance_solves_its_equations(spark):
    edges, _, _ = _fixture_graph(spark)
    got = {r.id: r.importance for r in graph.importance(edges).collect()}
    links = {(r.src, r.dst): r.weight for r in edges.collect()}
    out = {v: sum(w for (a, _), w in links.items() if a == v) for v in got}
    lost = sum(got[v] for v in got if not out[v])
    for vertex, value in got.items():
        into = sum(got[a] * w / out[a] for (a, b), w in links.items() if b == vertex)
        assert abs(value - 0.15 / 5 - 0.85 * (into + lost / 5)) < 1e-7
    assert abs(sum(got.values()) - 1) < 1e-9


def test_state_exports(spark, small_dir, scratch):
    features = network.state_connectivity_features(spark, small_dir, f"{scratch}/features")
    scores = {r.state: r.score for r in network.state_connectivity(spark, small_dir).collect()}
    text = [json.loads(r.value) for r in spark.read.text(f"{scratch}/features").collect()]
    assert len(text) == features.count() >= len(scores)
    for feature in text:
        assert feature["properties"]["score"] == scores[feature["properties"]["state"]]
        assert feature["geometry"]["type"] in ("Polygon", "MultiPolygon")
        assert "geometry" not in feature["properties"]
    study = network.connectivity_study_batch(spark, small_dir, f"{scratch}/study")
    rows = {r.output: r.rows for r in study.collect()}
    assert rows["state_connectivity"] == len(scores) and len(rows) == 9
    contracted = network.state_contracted_graph(spark, small_dir)
    vertices = graph.graph_vertices(contracted).count()
    assert rows["state_graph_export"] == 2 + vertices + contracted.count()
    assert spark.read.text(f"{scratch}/study/state_graph_export").count() == rows["state_graph_export"]


def test_state_graph_keeps_total_weight(spark, small_dir):
    edges = network.route_graph_edges(spark, small_dir)
    contracted = network.state_contracted_graph(spark, small_dir)
    total = edges.agg(F.sum("weight")).first()[0]
    assert contracted.agg(F.sum("weight")).first()[0] == total
    assert os.path.isdir(small_dir)


def test_airports_in_graph_semi_join(spark):
    airports = spark.createDataFrame(
        [("AAA", "A one"), ("AAA", "A two"), ("ZZZ", "Z")], "airport_code string, airport_name string"
    )
    vertices = spark.createDataFrame([("AAA",), ("BBB",)], "id string")
    got = sorted(r.airport_name for r in graph.airports_in_graph(airports, vertices).collect())
    assert got == ["A one", "A two"]
