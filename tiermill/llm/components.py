"""Connected components using the large-star/small-star algorithm (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiermill import scratch


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its component's smallest node, ``root``.

    Self-loops are ignored. No step collects a node's neighbours or increases the edge count, and
    the number of iterations is logarithmic in the component size. All join inputs are materialized,
    which truncates the lineage and lets Spark split skewed joins on high-degree nodes across tasks.
    """
    endpoints = F.greatest(*edges.columns).alias("node"), F.least(*edges.columns).alias(
        "other"
    )
    descending_edges = edges.select(*endpoints).where(F.col("node") != F.col("other"))
    while True:
        descending_edges = scratch.materialize(descending_edges.distinct(), "links")
        ascending_edges = descending_edges.select(
            F.col("other").alias("node"), F.col("node").alias("other")
        )
        nodes = scratch.materialize(
            _find_min_neighbours(descending_edges.union(ascending_edges)), "nodes"
        )
        if nodes.where(
            (F.col("root") < F.col("node")) & (F.col("degree") > 1)
        ).isEmpty():
            return nodes.select("node", "root")
        large_stars = (
            ascending_edges.join(nodes, "node")
            .select("other", "root")
            .toDF("node", "other")
        )
        descending_edges = _apply_small_star(scratch.materialize(large_stars, "stars"))


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    """Return each node's ``degree`` and the minimum of the node and its neighbours as ``root``."""
    return edges.groupBy("node").agg(
        F.least("node", F.min("other")).alias("root"), F.count("*").alias("degree")
    )


def _apply_small_star(descending_edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = scratch.materialize(
        _find_min_neighbours(descending_edges), "lowest"
    )
    source = F.when(F.col("other") == F.col("root"), F.col("node")).otherwise(
        F.col("other")
    )
    return descending_edges.join(min_neighbours, "node").select(
        source.alias("node"), F.col("root").alias("other")
    )
