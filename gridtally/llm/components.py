"""Connected components, computed on arrays within a task or across the cluster by alternating star contractions."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridtally.operators.joins import lookup, materialize_for_lookup
from gridtally.session import materialize


def merge_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union each pair of nodes, updating ``labels`` in place to the smallest node in each component."""
    while (unmerged := labels[left] != labels[right]).any():
        left = labels[left[unmerged]]
        right = labels[right[unmerged]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(labels, compressed := labels[labels]):
            labels[:] = compressed


def connected_components(links: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``component`` (the smallest reachable node), omitting those smallest nodes.

    Each edge points from ``node`` to a smaller node, ``lower``. Every iteration applies a large-star and a
    small-star step (Kiveris et al., 2014), moving edges towards the smallest node until only stars remain. A
    high-degree node's edges are never collected in one task: minima are aggregated map-side and joined back, salted
    by the other endpoint. Each iteration is written to shared storage, so executor loss costs at most one iteration.
    """
    links = materialize(links.select("node", "lower").distinct())
    while True:
        links = materialize(small_star(materialize_for_lookup(large_star(links))))
        if links.filter("moved").isEmpty():
            return links.select("node", F.col("lower").alias("component"))


def large_star(links: DataFrame) -> DataFrame:
    """Redirect each edge to the smallest neighbour of its lower endpoint."""
    min_neighbours = (
        links.groupBy("node")
        .agg(F.min("lower").alias("least"))
        .withColumnRenamed("node", "lower")
    )
    return lookup(links.select("node", "lower"), min_neighbours, ["lower"]).select(
        "node",
        F.coalesce("least", "lower").alias("lower"),
        F.isnotnull("least").alias("moved"),
    )


def small_star(links: DataFrame) -> DataFrame:
    """Keep each node's edge to its smallest neighbour and reconnect its other neighbours to that neighbour."""
    min_neighbours = links.groupBy("node").agg(F.min("lower").alias("least"))
    needs_rewiring = F.col("lower") != F.col("least")
    rewired = lookup(
        links.select("lower", "node", "moved"), min_neighbours, ["node"], "inner"
    ).select(
        F.when(needs_rewiring, F.col("lower")).otherwise(F.col("node")).alias("node"),
        F.col("least").alias("lower"),
        (F.col("moved") | needs_rewiring).alias("moved"),
    )
    return rewired.groupBy("node", "lower").agg(F.bool_or("moved").alias("moved"))
