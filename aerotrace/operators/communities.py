"""Groups of vertices that are linked more among themselves than their links' weight
alone would make likely (modularity).

Every vertex starts on its own.  A round considers joining two linked groups, moving a
vertex to a group it is linked with, and giving a vertex a group of its own.  Changes that
touch different groups don't influence each other's gain, so all that are the best for
every group they touch are made at once.  The search ends when no change gains more than
``LEAST_GAIN``.  Weights are whole numbers and ties are settled by name, so a graph
always gives the same groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerotrace.operators.graph import graph_vertices
from aerotrace.staging import keep

LEAST_GAIN = 1e-6


def group_changes(members: DataFrame, links: DataFrame, total: int) -> DataFrame:
    """All changes that gain enough: ``gain``, ``id`` of the vertex that moves (null if
    the groups join), ``source`` and ``dest`` group (null for a new one)."""
    sums = members.groupBy("community").agg(F.sum("degree").alias("held"), F.count("*").alias("size"))
    placed = members.join(sums, "community")
    other = members.select(F.col("id").alias("other"), F.col("community").alias("dest"))
    toward = links.join(placed, "id").join(other, "other").groupBy(
        "id", "degree", F.col("community").alias("source"), "held", "size", "dest").agg(F.sum("weight").alias("weight"))
    inside = F.coalesce(F.sum(F.when(F.col("source") == F.col("dest"), F.col("weight"))).over(Window.partitionBy("id")), F.lit(0))
    reached = sums.select(F.col("community").alias("dest"), F.col("held").alias("dest_held"))
    toward = toward.withColumn("inside", inside).join(reached, "dest")

    # Gains are in units of the total weight; (a, b) is how much two sides expect to share.
    expected = lambda a, b: a * b / (2.0 * total)
    outward = toward.where("source <> dest")
    moves = outward.where("size > 1").select(
        (F.col("weight") - F.col("inside") - expected(F.col("degree"), F.col("dest_held") - F.col("held") + F.col("degree"))).alias("gain"),
        "id", "source", "dest")
    leaves = toward.where("size > 1").select("id", "source", "inside", "degree", "held").distinct().select(
        (-F.col("inside") - expected(F.col("degree"), F.col("degree") - F.col("held"))).alias("gain"),
        "id", "source", F.lit(None).cast("string").alias("dest"))
    joins = outward.where("source < dest").groupBy("source", "dest", "held", "dest_held").agg(F.sum("weight").alias("weight")).select(
        (F.col("weight") - expected(F.col("held"), F.col("dest_held"))).alias("gain"),
        F.lit(None).cast("string").alias("id"), "source", "dest")
    return moves.unionByName(leaves).unionByName(joins).where(F.col("gain") > LEAST_GAIN * total)


def independent_changes(changes: DataFrame) -> DataFrame:
    """Those that are the best for every group they touch."""
    touched = changes.select(F.struct("gain", "id", "source", "dest").alias("change")).select(
        "change", F.explode(F.array_compact(F.array("change.source", "change.dest"))).alias("community"))
    best = touched.groupBy("community").agg(F.max("change").alias("change"))
    needed = F.when(F.col("change.dest").isNull(), 1).otherwise(2)
    return best.groupBy("change").agg(F.count("*").alias("times")).where(F.col("times") == needed).select("change.*")


def communities(edges: DataFrame) -> DataFrame:
    """``id`` and ``community``, the smallest vertex of its group.  Weights of both
    directions are added and self-loops are ignored."""
    ends = F.array(F.struct(F.col("src").alias("id"), F.col("dst").alias("other")),
                   F.struct(F.col("dst").alias("id"), F.col("src").alias("other")))
    links = keep(edges.where("src <> dst").select(F.inline(ends), "weight").groupBy("id", "other").agg(
        F.sum("weight").alias("weight")), "links")
    total = (links.agg(F.sum("weight")).first()[0] or 0) // 2
    degrees = links.groupBy("id").agg(F.sum("weight").alias("degree"))
    members = keep(graph_vertices(edges).join(degrees, "id", "left").select(
        "id", F.coalesce("degree", F.lit(0)).alias("degree"), F.col("id").alias("community")), "groups")
    while total:
        changes = keep(independent_changes(group_changes(members, links, total)), "changes")
        if changes.isEmpty():
            break
        moved = changes.where("id is not null").select("id", F.col("dest").alias("moved_to"), F.lit(True).alias("moves"))
        joined = changes.where("id is null").select(F.col("source").alias("community"), F.col("dest").alias("joined"))
        placed = members.join(moved, "id", "left").join(joined, "community", "left").select(
            "id", "degree", F.when(F.col("moves"), F.col("moved_to")).otherwise(F.coalesce("joined", "community")).alias("now"))
        # A vertex that leaves for a group of its own has no group yet.
        alone = F.when(F.col("now").isNull(), F.col("id"))
        members = keep(placed.select("id", "degree", F.min("id").over(
            Window.partitionBy("now", alone)).alias("community")), "groups")
    return members.select("id", "community")
