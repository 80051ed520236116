"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerotrace.staging import keep



def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is connected with, for
    every node that ``links`` (columns ``a``, ``b``) joins to a smaller one.

    Each round points every node to the smallest node two links away, so long
    chains halve.  Links only ever point to smaller nodes, which ends the search
    when all point straight to the smallest.  Nodes with a large share of all
    links are keys of plain joins, which adaptive execution splits.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("toward"))
    links, before = keep(links.distinct(), "links"), None
    checksum = (F.count("*"), F.sum(F.xxhash64("node", "toward").cast("decimal(38,0)")))
    while (now := links.agg(*checksum).first()) != before:
        before = now
        least = keep(links.groupBy("node").agg(F.min("toward").alias("least")), "least")
        jumped = links.join(least.withColumnRenamed("node", "toward"), "toward", "left").select(
            "node", F.coalesce("least", "toward").alias("toward"))
        smallest = jumped.groupBy("node").agg(F.min("toward").alias("least"))
        pairs = jumped.join(smallest, "node").select(F.explode(F.array(
            F.struct("node", F.col("least").alias("toward")),
            F.struct(F.col("toward").alias("node"), F.col("least").alias("toward")))).alias("link"))
        links = keep(pairs.select("link.*").where("node <> toward").distinct(), "links")
    return links.withColumnRenamed("toward", "component")
