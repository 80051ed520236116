"""Clustering airports by coordinates.

* k-means: Spark MLlib's distributed k-means (k-means|| initialisation).
* Density clusters (DBSCAN semantics): core points have at least
  ``min_points`` points within ``eps`` (themselves included), clusters are
  the connected components of core points linked within ``eps``, found by
  iterated minimum-label propagation, and a non-core point within ``eps``
  of a core point joins that core point's cluster (the smallest such
  cluster id).  Other points are noise.  Neighbours are found with
  equi-joins on grid cells; dense cells are handled as a whole (see
  ``density_clusters``).
"""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerotrace.session import ensure_checkpoint_dir


def kmeans_clusters(
    points: DataFrame, x_col: str, y_col: str, k: int = 8, seed: int = 7
) -> DataFrame:
    """Each row with a ``cluster`` id; rows without coordinates get null."""
    located = points.filter(F.col(x_col).isNotNull() & F.col(y_col).isNotNull())
    features = VectorAssembler(inputCols=[x_col, y_col], outputCol="_features").transform(located)
    model = KMeans(k=k, seed=seed, featuresCol="_features", predictionCol="cluster").fit(features)
    clustered = model.transform(features).drop("_features")
    missing = points.filter(F.col(x_col).isNull() | F.col(y_col).isNull()).withColumn(
        "cluster", F.lit(None).cast("int")
    )
    return clustered.unionByName(missing)


def _cell(c: str, side: float) -> F.Column:
    return F.floor(F.col(c) / F.lit(side)).cast("bigint")


def _offsets(reach: int) -> F.Column:
    return F.array(*[
        F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy"))
        for dx in range(-reach, reach + 1) for dy in range(-reach, reach + 1)
    ])


def _near(probes: DataFrame, targets: DataFrame, eps: float, reach: int) -> DataFrame:
    """(a, b) pairs within eps, probing the cells around each ``a``."""
    carried = [c for c in probes.columns if c not in ("cx", "cy")]
    shifted = probes.select(
        *carried, F.inline(_offsets(reach)), "cx", "cy"
    ).select(*carried, (F.col("cx") + F.col("dx")).alias("cx"),
             (F.col("cy") + F.col("dy")).alias("cy"))
    pairs = shifted.join(targets, ["cx", "cy"])
    dist2 = (F.col("ax") - F.col("bx")) ** 2 + (F.col("ay") - F.col("by")) ** 2
    return pairs.filter(dist2 <= F.lit(eps * eps))


SUBCELLS = 4


def _dense_cell_links(dense: DataFrame, side: float, eps: float) -> DataFrame:
    """(a_node, b_node) for neighbouring dense cells with two points within
    eps of each other.

    Each dense cell is reduced to its occupied sub-cells (at most
    ``SUBCELLS`` squared, however many points it holds).  A pair of
    sub-cells whose boxes are entirely within eps links the two cells
    outright.  Only for cell pairs without such a sure link are points
    compared, and only the points of sub-cell pairs whose boxes straddle the
    eps distance.
    """
    sub = side / SUBCELLS
    cells = dense.select(
        "node", "cx", "cy", "pid", "x", "y",
        _cell("x", sub).alias("sx"), _cell("y", sub).alias("sy"),
    )
    occupied = cells.select("node", "cx", "cy", "sx", "sy").distinct()
    a_side = occupied.select(
        F.col("node").alias("a_node"), F.col("sx").alias("asx"), F.col("sy").alias("asy"),
        F.inline(_offsets(2)), "cx", "cy",
    ).select("a_node", "asx", "asy", (F.col("cx") + F.col("dx")).alias("cx"),
             (F.col("cy") + F.col("dy")).alias("cy"))
    b_side = occupied.select(
        F.col("node").alias("b_node"), "cx", "cy", F.col("sx").alias("bsx"), F.col("sy").alias("bsy")
    )
    pairs = a_side.join(b_side, ["cx", "cy"]).filter(F.col("a_node") != F.col("b_node"))
    gap_x = F.greatest(F.abs(F.col("asx") - F.col("bsx")) - 1, F.lit(0)) * F.lit(sub)
    gap_y = F.greatest(F.abs(F.col("asy") - F.col("bsy")) - 1, F.lit(0)) * F.lit(sub)
    span_x = (F.abs(F.col("asx") - F.col("bsx")) + 1) * F.lit(sub)
    span_y = (F.abs(F.col("asy") - F.col("bsy")) + 1) * F.lit(sub)
    near_enough = gap_x * gap_x + gap_y * gap_y <= F.lit(eps * eps * (1 + 1e-9))
    surely = span_x * span_x + span_y * span_y <= F.lit(eps * eps * (1 - 1e-9))
    classified = pairs.filter(near_enough).withColumn("sure", surely).checkpoint()
    sure = classified.filter(F.col("sure")).select("a_node", "b_node").distinct()
    open_pairs = classified.filter(~F.col("sure")).join(sure, ["a_node", "b_node"], "left_anti")
    a_points = cells.select(F.col("node").alias("a_node"), F.col("sx").alias("asx"),
                            F.col("sy").alias("asy"), F.col("x").alias("ax"), F.col("y").alias("ay"))
    b_points = cells.select(F.col("node").alias("b_node"), F.col("sx").alias("bsx"),
                            F.col("sy").alias("bsy"), F.col("x").alias("bx"), F.col("y").alias("by"))
    checked = (
        open_pairs.join(a_points, ["a_node", "asx", "asy"])
        .join(b_points, ["b_node", "bsx", "bsy"])
        .filter((F.col("ax") - F.col("bx")) ** 2 + (F.col("ay") - F.col("by")) ** 2
                <= F.lit(eps * eps))
        .select("a_node", "b_node")
    )
    return sure.unionByName(checked).distinct()


def density_clusters(
    points: DataFrame,
    id_col: str,
    x_col: str,
    y_col: str,
    eps: float = 2.0,
    min_points: int = 4,
) -> DataFrame:
    """Each row with ``cluster`` (smallest id among the core points of its
    cluster, null for noise), ``is_core`` and ``is_noise``.

    Grid cells have side eps / sqrt(2), so any two points of one cell are
    within eps.  A cell holding at least ``min_points`` points is therefore
    all core and connected, and needs no point pairs at all; its points act
    as one node.  Point pairs are formed only for points of sparse cells
    (fewer than ``min_points`` each) against the 5 x 5 cells around them;
    neighbouring dense cells are linked through their occupied sub-cells
    (see ``_dense_cell_links``).  ``id_col`` must be unique.
    """
    spark = points.sparkSession
    ensure_checkpoint_dir(spark)
    # a hair under eps / sqrt(2), so rounding cannot put two points more
    # than eps apart into one cell; two cells still span more than eps
    side = eps / math.sqrt(2.0) * (1.0 - 1e-12)
    located = points.filter(F.col(x_col).isNotNull() & F.col(y_col).isNotNull()).select(
        F.col(id_col).alias("pid"), F.col(x_col).alias("x"), F.col(y_col).alias("y"),
        _cell(x_col, side).alias("cx"), _cell(y_col, side).alias("cy"),
    )
    cell_sizes = located.groupBy("cx", "cy").agg(
        F.count(F.lit(1)).alias("cell_n"), F.min("pid").alias("cell_min")
    )
    pts = located.join(cell_sizes, ["cx", "cy"]).withColumn(
        "dense", F.col("cell_n") >= min_points
    ).checkpoint()
    node_of = F.when(
        F.col("dense"), F.concat(F.lit("cell:"), F.col("cx").cast("string"), F.lit(":"),
                                 F.col("cy").cast("string"))
    )
    targets = pts.select(
        F.col("pid").alias("b"), F.col("x").alias("bx"), F.col("y").alias("by"), "cx", "cy",
        F.col("dense").alias("b_dense"), node_of.alias("b_cell"),
    )
    sparse = pts.filter(~F.col("dense")).select(
        F.col("pid").alias("a"), F.col("x").alias("ax"), F.col("y").alias("ay"), "cx", "cy"
    )
    # neighbours of sparse points (self included): bounded per point by the
    # sparse cells around it plus the dense cells it touches
    sparse_pairs = _near(sparse, targets, eps, 2).select("a", "b", "b_dense", "b_cell").checkpoint()
    sparse_core = (
        sparse_pairs.groupBy("a").agg(F.count(F.lit(1)).alias("n"))
        .filter(F.col("n") >= min_points).select(F.col("a").alias("pid"))
    )
    core_node = (
        pts.filter(F.col("dense")).select("pid", node_of.alias("node"), F.col("cell_min").alias("seed"))
        .unionByName(sparse_core.select("pid", F.concat(F.lit("pt:"), F.col("pid")).alias("node"),
                                        F.col("pid").alias("seed")))
    ).checkpoint()
    nodes = core_node.groupBy("node").agg(F.min("seed").alias("label"))
    # links: sparse core to any core neighbour, and dense cell to dense cell
    core_b = core_node.select(F.col("pid").alias("b"), F.col("node").alias("b_node"))
    core_a = core_node.select(F.col("pid").alias("a"), F.col("node").alias("a_node"))
    sparse_links = sparse_pairs.join(core_a, "a").join(core_b, "b").select("a_node", "b_node")
    dense_links = _dense_cell_links(pts.filter(F.col("dense")).withColumn("node", node_of),
                                    side, eps)
    one_way = sparse_links.unionByName(dense_links).filter(F.col("a_node") != F.col("b_node"))
    links = (
        one_way.unionByName(one_way.select(F.col("b_node").alias("a_node"),
                                           F.col("a_node").alias("b_node")))
        .distinct()
    ).checkpoint()
    labels = nodes.checkpoint()
    # Labels only ever fall, so this ends when none does.
    while True:
        offered = links.join(labels.withColumnRenamed("node", "b_node"), "b_node").select(
            F.col("a_node").alias("node"), "label"
        )
        updated = (
            labels.unionByName(offered).groupBy("node").agg(F.min("label").alias("label"))
        ).checkpoint()
        changed = updated.join(labels.withColumnRenamed("label", "old"), "node").filter(
            F.col("label") != F.col("old")
        )
        done = changed.isEmpty()
        labels = updated
        if done:
            break
    point_label = core_node.join(labels, "node").select("pid", "label")
    core_cluster = point_label.select(
        F.col("pid").alias(id_col), F.col("label").alias("cluster"), F.lit(True).alias("is_core")
    )
    # border points: sparse, not core, with a core neighbour
    border = (
        sparse_pairs.join(point_label.select(F.col("pid").alias("b"), "label"), "b")
        .join(core_node.select(F.col("pid").alias("a")), "a", "left_anti")
        .groupBy("a").agg(F.min("label").alias("cluster"))
        .select(F.col("a").alias(id_col), "cluster", F.lit(False).alias("is_core"))
    )
    assigned = core_cluster.unionByName(border)
    return (
        points.join(assigned, id_col, "left")
        .withColumn("is_core", F.coalesce(F.col("is_core"), F.lit(False)))
        .withColumn("is_noise", F.col("cluster").isNull())
    )
