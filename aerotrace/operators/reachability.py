"""Which vertices of a graph can reach each other, and which hold it together.

Both searches spread labels along edges: in each round every vertex takes the smallest
label offered to it, until none changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerotrace.operators.graph import graph_vertices
from aerotrace.staging import keep


def spread_least(labels: DataFrame, steps: DataFrame, within: list[str] = []) -> DataFrame:
    """Give each vertex the smallest ``label`` among those that reach it along ``steps``
    (``id``, ``next``).  ``labels`` has ``id``, ``label`` and the columns ``within``, each
    value of which is a graph of its own with the same steps."""
    keys = [*within, "id"]
    labels = keep(labels, "labels")
    while True:
        offers = labels.join(steps, "id").groupBy(*within, F.col("next").alias("id")).agg(F.min("label").alias("offered"))
        labels = keep(labels.join(offers, keys, "left").select(
            *keys, F.least("label", "offered").alias("label"),
            F.coalesce(F.col("offered") < F.col("label"), F.lit(False)).alias("changed")), "labels")
        if labels.where("changed").isEmpty():
            return labels.drop("changed")


def strong_groups(edges: DataFrame) -> DataFrame:
    """``id`` and ``group``, the smallest vertex among those that can reach it and that it
    can reach along directed edges.

    Each round labels every vertex with the smallest one that reaches it.  A vertex with
    its own label leads a group: all of that label that can reach it back.  These leave
    the graph, and the rest is searched again.
    """
    steps = keep(edges.where("src <> dst").select(F.col("src").alias("id"), F.col("dst").alias("next")).distinct(), "steps")
    left, found = keep(graph_vertices(edges), "vertices"), None
    while found is None or not left.isEmpty():
        labels = spread_least(left.select("id", F.col("id").alias("label")), steps)
        ends = labels.select(F.col("id").alias("next"), F.col("label").alias("next_label"))
        back = keep(steps.join(labels, "id").join(ends, "next").where("label = next_label").select(
            F.col("next").alias("id"), F.col("id").alias("next")), "steps-back")
        # Backwards, a leader's label reaches its group; others keep a label above all ids.
        above = F.struct((F.col("id") != F.col("label")).alias("other"), F.col("label").alias("leader"))
        group = spread_least(labels.select("id", above.alias("label")), back).where("not label.other").select(
            "id", F.col("label.leader").alias("group"))
        group = keep(group, "groups")
        found = group if found is None else found.unionByName(group)
        left = keep(left.join(group, "id", "left_anti"), "vertices")
        steps = keep(steps.join(left, "id", "left_semi").join(
            left.select(F.col("id").alias("next")), "next", "left_semi").select("id", "next"), "steps")
    return found


def critical_vertices(edges: DataFrame) -> DataFrame:
    """Vertices whose removal splits their component, regardless of directions: ``id``,
    ``pieces`` left, and ``cut_off``, the vertices in all pieces but the largest.

    Every removal is tried at once, so rows are pairs of vertices, as for hop distances.
    A vertex with a single neighbour splits nothing and is not tried.
    """
    both = F.array(F.struct(F.col("src").alias("id"), F.col("dst").alias("next")),
                   F.struct(F.col("dst").alias("id"), F.col("src").alias("next")))
    steps = keep(edges.where("src <> dst").select(F.inline(both)).distinct(), "links")
    tried = steps.groupBy("id").agg(F.count("*").alias("neighbours")).where("neighbours > 1").select(
        F.col("id").alias("removed"))
    component = keep(spread_least(graph_vertices(edges).select("id", F.col("id").alias("label")), steps), "components")
    of_removed = component.select(F.col("id").alias("removed"), "label").join(tried, "removed")
    rest = of_removed.join(component, "label").where("id <> removed").select("removed", "id", F.col("id").alias("label"))
    # A removed vertex has no label, so nothing spreads through it.
    sizes = spread_least(rest, steps, ["removed"]).groupBy("removed", "label").agg(F.count("*").alias("held"))
    return sizes.groupBy(F.col("removed").alias("id")).agg(
        F.count("*").alias("pieces"), (F.sum("held") - F.max("held")).alias("cut_off")).where("pieces > 1")
