"""Geography and route-network jobs.

Airports get a state by point-in-polygon against the state boundaries; the
route graph is built from current flights; contraction merges airports by
the merge list and then by state; hop distances and connectivity scores
come from a breadth-first search over the (contracted) graph.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerotrace.operators import centrality, communities, geo, graph, nearest, reachability
from aerotrace.plans.reports import current_flight_rows
from aerotrace.session import ensure_checkpoint_dir
from aerotrace.sources import sinks
from aerotrace.sources.tables import (
    load_airport_merges,
    load_airports,
    load_state_shapes as read_state_shapes,
)
from aerotrace.staging import keep, new_folder


def load_state_shapes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return geo.load_state_shapes(read_state_shapes(spark, tables_dir))


def assign_airport_states(spark: SparkSession, tables_dir: str) -> DataFrame:
    return geo.assign_airport_states(
        load_airports(spark, tables_dir), load_state_shapes(spark, tables_dir)
    )


def _airport_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per airport code: coordinates and state, checkpointed (one row per
    listed airport) because several graph steps read it."""
    ensure_checkpoint_dir(spark)
    airports = load_airports(spark, tables_dir)
    with_states = geo.assign_regions(airports, load_state_shapes(spark, tables_dir),
                                     "longitude", "latitude")
    return graph.airport_attributes(with_states).checkpoint()


def route_graph_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.route_graph_edges(current_flight_rows(spark, tables_dir))


def _shared_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Route edges (one row per route) checkpointed once, so the vertex list,
    the contraction map and the contraction all read one computation of the
    flights instead of one each."""
    ensure_checkpoint_dir(spark)
    return route_graph_edges(spark, tables_dir).checkpoint()


def route_graph_vertices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.route_graph_vertices(
        _shared_edges(spark, tables_dir), _airport_attributes(spark, tables_dir)
    )


def state_airport_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    vertices = route_graph_vertices(spark, tables_dir)
    return (
        vertices.filter(F.col("state").isNotNull())
        .groupBy("state")
        .agg(F.sort_array(F.collect_list("id")).alias("airports"))
        .select("state", "airports", F.size("airports").alias("n_airports"))
    )


def _contraction(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    edges = _shared_edges(spark, tables_dir)
    attributes = _airport_attributes(spark, tables_dir)
    vertices = graph.graph_vertices(edges)
    mapping = graph.contraction_map(vertices, attributes, load_airport_merges(spark, tables_dir))
    return edges, mapping


def state_contracted_graph(spark: SparkSession, tables_dir: str) -> DataFrame:
    edges, mapping = _contraction(spark, tables_dir)
    return graph.contract(edges, mapping)


def airport_hop_distances(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.hop_distances(route_graph_edges(spark, tables_dir))


def airport_connectivity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    scores = graph.connectivity_scores(airport_hop_distances(spark, tables_dir))
    return scores.select(F.col("source").alias("airport"), "score", "reachable")


def _state_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per state: its representative vertex, score and reachable count."""
    edges, mapping = _contraction(spark, tables_dir)
    return _scores_of_states(graph.contract(edges, mapping), mapping)


def _scores_of_states(contracted: DataFrame, mapping: DataFrame) -> DataFrame:
    scores = graph.connectivity_scores(graph.hop_distances(contracted))
    reps = mapping.filter(F.col("state").isNotNull()).select(
        F.col("rep").alias("source"), "state"
    ).distinct()
    return scores.join(reps, "source").select(
        "state", F.col("source").alias("airport"), "score", "reachable"
    )


def _with_classes(scores: DataFrame) -> DataFrame:
    return graph.quantile_classes(scores, "score").select(
        "state", "airport", "score", "reachable", "quantile_class"
    )


def state_connectivity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _with_classes(_state_scores(spark, tables_dir))


def _best(scores: DataFrame) -> DataFrame:
    return graph.ranked(scores, [F.col("score"), F.col("state")], 10).select(
        "rank", "state", "score"
    )


def best_connected_states(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _best(_state_scores(spark, tables_dir))


def _worst(scores: DataFrame) -> DataFrame:
    return graph.ranked(scores, [F.col("score").desc(), F.col("state")], 10).select(
        "rank", "state", "score"
    )


def worst_connected_states(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _worst(_state_scores(spark, tables_dir))


def state_score_scaled(spark: SparkSession, tables_dir: str) -> DataFrame:
    scores = _state_scores(spark, tables_dir)
    return graph.min_max_scale(scores, "score", "scaled").select("state", "score", "scaled")


def graph_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    edges, mapping = _contraction(spark, tables_dir)
    return graph.graph_size(edges, "airports").unionByName(
        graph.graph_size(graph.contract(edges, mapping), "states")
    )


def airport_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PageRank of every airport in the route graph."""
    return graph.importance(_shared_edges(spark, tables_dir)).withColumnRenamed("id", "airport")


def airport_betweenness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of the network's shortest routes that runs through each airport."""
    return centrality.betweenness(_shared_edges(spark, tables_dir)).withColumnRenamed("id", "airport")


def mutually_reachable_airports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of airports with routes both ways, named after their smallest code."""
    groups = reachability.strong_groups(_shared_edges(spark, tables_dir))
    size = F.count("*").over(Window.partitionBy("group"))
    return groups.select(F.col("id").alias("airport"), F.col("group").alias("group_code"), size.alias("group_size"))


def route_communities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of airports that mostly fly among themselves."""
    return communities.communities(_shared_edges(spark, tables_dir)).withColumnRenamed("id", "airport")


def critical_airports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Airports whose closure would split the route network."""
    return reachability.critical_vertices(_shared_edges(spark, tables_dir)).withColumnRenamed("id", "airport")


def nearest_airports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest others of each listed airport, as alternates when it closes."""
    places = load_airports(spark, tables_dir).withColumnRenamed("airport_code", "code")
    return nearest.nearest_places(places).withColumnsRenamed({"code": "airport_code", "near": "near_code"})


def route_graph_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The airport route graph as network text (see ``graph.network_lines``)."""
    edges = _shared_edges(spark, tables_dir)
    vertices = graph.route_graph_vertices(edges, _airport_attributes(spark, tables_dir))
    return graph.network_lines(vertices, edges)


def contracted_vertices(contracted: DataFrame, attributes: DataFrame) -> DataFrame:
    """Vertices of a contracted graph: ``id``, position and state."""
    ends = contracted.select(F.inline(F.array(
        F.struct(F.col("src").alias("id"), F.col("src_state").alias("state")),
        F.struct(F.col("dst").alias("id"), F.col("dst_state").alias("state")))))
    return ends.distinct().join(attributes.select("id", "x", "y"), "id", "left")


def state_graph_export(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The state-contracted graph as network text, also written to ``out_dir``
    (by default a new folder on shared storage)."""
    contracted = keep(state_contracted_graph(spark, tables_dir), "state-graph")
    vertices = contracted_vertices(contracted, _airport_attributes(spark, tables_dir))
    lines = keep(graph.network_lines(vertices, contracted), "state-lines")
    sinks.sink_lines(lines, out_dir or new_folder(spark, "state-graph-text"))
    return lines


def connectivity_features(shapes: DataFrame, scores: DataFrame) -> DataFrame:
    """State boundaries with the scores of the states of their name."""
    return shapes.withColumnRenamed("name", "state").join(scores, "state").select(
        "region_id", "state", "postal", "airport", "score", "reachable", "quantile_class", "geometry")


def state_connectivity_features(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The data behind the connectivity map, also written as GeoJSON to
    ``out_dir`` (by default a new folder on shared storage)."""
    features = keep(connectivity_features(
        read_state_shapes(spark, tables_dir), state_connectivity(spark, tables_dir)), "state-features")
    sinks.sink_geojson_shapes(features, "geometry", out_dir or new_folder(spark, "state-features-geojson"))
    return features


def run_connectivity_study(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Compute the state connectivity study from one read of the flights and
    write each output to its folder in ``out_dir``, replacing earlier ones: tables
    as CSV, map features as GeoJSON and the network as text.  Returns (output, rows).
    """
    edges = keep(route_graph_edges(spark, tables_dir), "edges")
    attributes = _airport_attributes(spark, tables_dir)
    mapping = graph.contraction_map(graph.graph_vertices(edges), attributes, load_airport_merges(spark, tables_dir))
    contracted = keep(graph.contract(edges, mapping), "state-graph")
    scores = keep(_scores_of_states(contracted, mapping), "state-scores")
    classes = keep(_with_classes(scores), "state-classes")
    outputs = {
        "route_graph_edges": edges,
        "route_graph_vertices": graph.route_graph_vertices(edges, attributes),
        "state_contracted_graph": contracted,
        "state_connectivity": classes,
        "best_connected_states": _best(scores),
        "worst_connected_states": _worst(scores),
        "graph_sizes": graph.graph_size(edges, "airports").unionByName(graph.graph_size(contracted, "states")),
        "state_connectivity_features": connectivity_features(read_state_shapes(spark, tables_dir), classes),
        "state_graph_export": graph.network_lines(contracted_vertices(contracted, attributes), contracted),
    }
    rows = []
    for name, output in outputs.items():
        output, path = keep(output, name), f"{out_dir}/{name}"
        if name == "state_connectivity_features":
            sinks.sink_geojson_shapes(output, "geometry", path)
        elif name == "state_graph_export":
            sinks.sink_lines(output, path)
        else:
            sinks.sink_csv(output, path)
        rows.append((name, output.count()))
    return spark.createDataFrame(rows, "output string, rows bigint")


def connectivity_study_batch(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run ``run_connectivity_study``, by default into the folder
    ``connectivity_study`` on shared storage."""
    return run_connectivity_study(
        spark, tables_dir, out_dir or f"{ensure_checkpoint_dir(spark).rstrip('/')}/connectivity_study")
