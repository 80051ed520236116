"""Route graphs as DataFrames: edges ``(src, dst, weight)`` and vertices.

Graph algorithms are written as joins and aggregates.  Breadth-first search
expands all sources at once: each round joins the frontier to the edges,
keeps pairs not seen before (anti join), and checkpoints the new frontier to
the shared checkpoint folder so lineage stays short and a lost executor
recomputes at most one round.  The driver only learns whether the frontier
is empty.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerotrace.session import ensure_checkpoint_dir
from aerotrace.staging import keep


def route_graph_edges(flights: DataFrame) -> DataFrame:
    """One directed edge per (origin, dest) code pair, weighted by flights."""
    return flights.groupBy(F.col("origin").alias("src"), F.col("dest").alias("dst")).agg(
        F.count(F.lit(1)).alias("weight")
    )


def graph_vertices(edges: DataFrame) -> DataFrame:
    """Distinct vertex ids among both edge ends."""
    ends = F.array(F.col("src"), F.col("dst"))
    return edges.select(F.explode(ends).alias("id")).distinct()


def airport_attributes(airports_with_states: DataFrame) -> DataFrame:
    """Per airport code: coordinates and state of its row with the smallest
    name (a code listed twice takes one row)."""
    best = F.min_by(
        F.struct("longitude", "latitude", "state"), F.col("airport_name")
    )
    return airports_with_states.groupBy("airport_code").agg(best.alias("_a")).select(
        F.col("airport_code").alias("id"),
        F.col("_a.longitude").alias("x"),
        F.col("_a.latitude").alias("y"),
        F.col("_a.state").alias("state"),
    )


def route_graph_vertices(edges: DataFrame, attributes: DataFrame) -> DataFrame:
    """Every vertex with x, y and state; null when the airport is unlisted."""
    return graph_vertices(edges).join(attributes, "id", "left").select("id", "x", "y", "state")


def airports_in_graph(airports: DataFrame, vertices: DataFrame) -> DataFrame:
    """Airport rows whose code is a vertex of the graph (a semi join)."""
    return airports.join(
        vertices.select(F.col("id").alias("airport_code")), "airport_code", "left_semi"
    )


def merge_map(merges: DataFrame) -> DataFrame:
    """merge_code -> keep_code, the smallest keep_code if several."""
    return merges.groupBy(F.col("merge_code").alias("id")).agg(
        F.min("keep_code").alias("keep")
    )


def contraction_map(vertices: DataFrame, attributes: DataFrame, merges: DataFrame) -> DataFrame:
    """Vertex id -> contracted id and its state.

    A merged vertex becomes its keep code and takes that code's state.
    Then all vertices of a state map to the smallest code of the state;
    stateless vertices map to themselves.
    """
    merged = (
        vertices.select("id")
        .join(merge_map(merges), "id", "left")
        .select("id", F.coalesce("keep", "id").alias("merged"))
    )
    states = attributes.select(F.col("id").alias("merged"), F.col("state"))
    merged = merged.join(states, "merged", "left")
    rep = F.when(
        F.col("state").isNotNull(), F.min("merged").over(Window.partitionBy("state"))
    ).otherwise(F.col("merged"))
    return merged.select("id", rep.alias("rep"), "state")


def contract(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    """Edges relabelled through ``mapping`` and summed; self-loops kept."""
    src = mapping.select(F.col("id").alias("src"), F.col("rep").alias("new_src"),
                         F.col("state").alias("src_state"))
    dst = mapping.select(F.col("id").alias("dst"), F.col("rep").alias("new_dst"),
                         F.col("state").alias("dst_state"))
    relabelled = edges.join(src, "src", "left").join(dst, "dst", "left")
    return relabelled.groupBy(
        F.coalesce("new_src", "src").alias("src"),
        F.coalesce("new_dst", "dst").alias("dst"),
    ).agg(
        F.first("src_state", ignorenulls=True).alias("src_state"),
        F.first("dst_state", ignorenulls=True).alias("dst_state"),
        F.sum("weight").cast("bigint").alias("weight"),
    ).select("src", "dst", "src_state", "dst_state", "weight")


def hop_distances(edges: DataFrame) -> DataFrame:
    """Unweighted directed shortest-path lengths from every vertex.

    Returns (source, target, hops) for every reachable pair, including
    (v, v, 0).  A round only writes the pairs it finds, and the search ends when a
    round finds none.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    adjacency = edges.select(F.col("src").alias("target"), F.col("dst").alias("next")).distinct().checkpoint()
    frontier = (
        adjacency.select(F.explode(F.array("target", "next")).alias("id"))
        .distinct()
        .select(F.col("id").alias("source"), F.col("id").alias("target"), F.lit(0).alias("hops"))
    ).checkpoint()
    visited = frontier
    for hops in count(1):
        frontier = (
            frontier.join(adjacency, "target")
            .select("source", F.col("next").alias("target"))
            .distinct()
            .join(visited.select("source", "target"), ["source", "target"], "left_anti")
            .withColumn("hops", F.lit(hops))
        ).checkpoint()
        if frontier.isEmpty():
            return visited
        visited = visited.unionByName(frontier)


def connectivity_scores(hops: DataFrame) -> DataFrame:
    """Per source: vertices reached (itself included) and mean hop distance."""
    return hops.groupBy("source").agg(
        (F.sum("hops") / F.count(F.lit(1))).cast("double").alias("score"),
        F.count(F.lit(1)).alias("reachable"),
    )


def quantile_classes(df: DataFrame, value_col: str, k: int = 6, digits: int = 9) -> DataFrame:
    """Zero-based class of each row among ``k`` quantile breaks.

    Breaks are the exact, linearly interpolated percentiles at 1/k .. k/k,
    with duplicates removed; a value's class is the index of the first
    break at or above it.  Both sides are rounded to ``digits`` places so
    a break equal to a data value compares equal.  The one-row break list
    is a global aggregate and is broadcast.
    """
    levels = [i / k for i in range(1, k + 1)]
    breaks = df.agg(
        F.array_distinct(
            F.transform(F.percentile(F.col(value_col), levels), lambda b: F.round(b, digits))
        ).alias("_breaks")
    )
    v = F.round(F.col(value_col), digits)
    return (
        df.join(F.broadcast(breaks), how="cross")
        .withColumn("quantile_class", F.size(F.filter("_breaks", lambda b: b < v)).cast("int"))
        .drop("_breaks")
    )


def min_max_scale(df: DataFrame, value_col: str, out_col: str) -> DataFrame:
    """(v - lo) / (hi - lo) over the whole column; null for all when hi = lo."""
    bounds = df.agg(F.min(value_col).alias("_lo"), F.max(value_col).alias("_hi"))
    scaled = F.when(
        F.col("_hi") > F.col("_lo"),
        (F.col(value_col) - F.col("_lo")) / (F.col("_hi") - F.col("_lo")),
    )
    return df.join(F.broadcast(bounds), how="cross").withColumn(out_col, scaled).drop("_lo", "_hi")


def ranked(df: DataFrame, order: list, k: int) -> DataFrame:
    """The first ``k`` rows in ``order`` with ``rank`` 1..k (a top-k report)."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def graph_size(edges: DataFrame, label: str) -> DataFrame:
    vertices = graph_vertices(edges).agg(F.count(F.lit(1)).alias("vertices"))
    n_edges = edges.agg(F.count(F.lit(1)).alias("edges"))
    return vertices.join(n_edges, how="cross").select(
        F.lit(label).alias("graph"), "vertices", "edges"
    )


def number_rows(df: DataFrame, order: list[str], name: str) -> DataFrame:
    """Number the rows 1, 2, ... in column ``name``, by the ``order`` columns.

    Rows are sorted over all workers.  Each part's rows are counted, and a row's
    number is the count of earlier parts plus its place.
    """
    placed = keep(df.repartitionByRange(*order).sortWithinPartitions(*order)
                  .withColumn("place", F.monotonically_increasing_id()), "ordered")
    part = F.shiftright("place", 33).alias("part")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = placed.groupBy(part).agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("held")).select(
        "part", (F.coalesce(F.sum("held").over(before), F.lit(0)) - F.col("first") + 1).alias("shift"))
    return placed.withColumn("part", part).join(parts, "part").withColumn(
        name, F.col("place") + F.col("shift")).drop("place", "part", "shift")


def network_lines(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """The graph in the Pajek network text layout: ``line_no`` from 1, ``line``.

    After ``*vertices n`` comes a line per vertex in the order of ids: number, id
    in quotes, x, y and state.  After ``*arcs`` comes a line per edge: the numbers
    of both ends and the weight.  An unknown position or state is left out.
    """
    quoted = lambda name: F.concat(F.lit('"'), F.col(name), F.lit('"'))
    numbered = keep(number_rows(vertices, ["id"], "number"), "numbered")
    total = numbered.count()
    position = F.when(F.col("x").isNotNull() & F.col("y").isNotNull(), F.concat_ws(" ", "x", "y"))
    vertex_lines = numbered.select(
        (F.col("number") + 1).alias("line_no"),
        F.concat_ws(" ", "number", quoted("id"), position, F.concat(F.lit("state "), quoted("state"))).alias("line"))
    ends = numbered.select("id", "number")
    arcs = edges.join(ends.toDF("src", "from"), "src").join(ends.toDF("dst", "to"), "dst")
    arc_lines = number_rows(arcs.select("from", "to", "weight"), ["from", "to"], "arc").select(
        (F.col("arc") + total + 2).alias("line_no"), F.concat_ws(" ", "from", "to", "weight").alias("line"))
    headers = edges.sparkSession.createDataFrame(
        [(1, f"*vertices {total}"), (total + 2, "*arcs")], "line_no bigint, line string")
    return headers.unionByName(vertex_lines).unionByName(arc_lines)


def importance(edges: DataFrame, damping: float = 0.85, precision: float = 1e-7) -> DataFrame:
    """PageRank of every vertex over weighted edges, as (``id``, ``importance``).

    Vertices without outgoing edges share their importance among all.  That adds
    the same to every vertex, so it is left out of the rounds and made up for by
    scaling the sum to 1.  The rounds end when all later ones together could change
    no value by more than ``precision`` of it.  Ten rounds are planned at a time.
    """
    out = edges.groupBy("src").agg(F.sum("weight").alias("total"))
    vertices = keep(graph_vertices(edges), "vertices")
    steps = keep(edges.join(out, "src").select(
        F.col("src").alias("id"), "dst", (damping * F.col("weight") / F.col("total")).alias("share")), "steps")
    onward = steps.select(F.col("id").alias("via"), F.col("dst").alias("end"), F.col("share").alias("further"))
    two_steps = steps.join(onward, steps["dst"] == onward["via"]).groupBy("id", F.col("end").alias("dst")).agg(
        F.sum(F.col("share") * F.col("further")).alias("share"))
    # A round is two steps at once: ``adds`` is what an end gains in either, ``moves``
    # what it passes on afterwards, and ``own`` the value that stays.
    part = lambda frame, **parts: frame.select("id", "dst", *(
        F.expr(parts.get(name, "0")).cast("double").alias(name) for name in ("own", "adds", "moves")))
    links = keep(
        part(steps, adds="share")
        .unionByName(part(two_steps, adds="share", moves="share"))
        .unionByName(part(vertices.withColumn("dst", F.col("id")), own="1"))
        .groupBy("id", "dst").agg(*(F.sum(name).alias(name) for name in ("own", "adds", "moves"))), "links")
    ranks = vertices.withColumns({"value": F.lit(1.0), "gained": F.lit(1.0)})
    while True:
        for _ in range(10):
            ranks = links.join(ranks, "id").groupBy(F.col("dst").alias("id")).agg(
                F.sum(F.col("own") * F.col("value") + F.col("adds") * F.col("gained")).alias("value"),
                F.sum(F.col("moves") * F.col("gained")).alias("gained"))
        ranks = keep(ranks, "importance")
        total, gained = ranks.agg(F.sum("value"), F.sum("gained")).first()
        if (gained or 0) * damping / (1 - damping) <= precision:  # every value is at least 1
            return ranks.select("id", (F.col("value") / F.lit(total)).alias("importance"))
