"""How much of a graph's shortest paths runs through each vertex.

All sources are searched at once, one level of hops a round.  On the way out each round
counts the shortest paths to the vertices it finds; on the way back each vertex hands
its share of the paths to those before it.  Rows are pairs of source and vertex, so the
work grows with pairs times edges, as for hop distances, and no graph is held by one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerotrace.operators.graph import graph_vertices
from aerotrace.staging import keep


def shortest_path_levels(edges: DataFrame) -> list[DataFrame]:
    """Per number of hops from 0: (``source``, ``id``, ``paths``), the vertices at that
    distance and the number of shortest paths to them."""
    steps = keep(edges.where("src <> dst").select(F.col("src").alias("id"), F.col("dst").alias("next")).distinct(), "steps")
    level = keep(graph_vertices(edges).select(
        F.col("id").alias("source"), "id", F.lit(1.0).alias("paths")), "paths")
    levels, seen = [], level.select("source", "id")
    while not level.isEmpty():
        levels.append(level)
        onward = level.join(steps, "id").groupBy("source", F.col("next").alias("id")).agg(F.sum("paths").alias("paths"))
        level = keep(onward.join(seen, ["source", "id"], "left_anti"), "paths")
        seen = seen.unionByName(level.select("source", "id"))
    return levels


def betweenness(edges: DataFrame) -> DataFrame:
    """Per vertex (``id``): the sum over all pairs of the fraction of the pair's shortest
    paths that pass through it, divided by the number of pairs.

    Pairs are ordered, of different vertices with a path; ends don't count as passed
    through.  Weights and self-loops are ignored.
    """
    levels = shortest_path_levels(edges)
    steps = edges.where("src <> dst").select("src", "dst").distinct()
    pairs = sum(level.count() for level in levels[1:])
    vertices = graph_vertices(edges)
    if len(levels) < 3:  # no pair is two hops apart
        return vertices.withColumn("betweenness", F.lit(0.0))
    # ``beyond`` is the share of paths that go on past a vertex, over all further targets.
    beyond, passed = keep(levels[-1].withColumn("beyond", F.lit(0.0)), "beyond"), []
    for level in reversed(levels[1:-1]):
        ahead = beyond.select("source", F.col("id").alias("dst"), ((1 + F.col("beyond")) / F.col("paths")).alias("each"))
        handed = level.join(steps, level["id"] == steps["src"]).join(ahead, ["source", "dst"]).groupBy("source", "id").agg(
            F.sum(F.col("paths") * F.col("each")).alias("beyond"))
        beyond = keep(level.join(handed, ["source", "id"], "left").withColumn(
            "beyond", F.coalesce("beyond", F.lit(0.0))), "beyond")
        passed.append(beyond.select("id", "beyond"))
    total = passed[0]
    for further in passed[1:]:
        total = total.unionByName(further)
    shares = total.groupBy("id").agg(F.sum("beyond").alias("share"))
    return vertices.join(shares, "id", "left").select(
        "id", (F.coalesce("share", F.lit(0.0)) / F.lit(pairs)).alias("betweenness"))
