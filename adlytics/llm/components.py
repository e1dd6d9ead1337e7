"""Connected components of a link table, within one task and across the cluster."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlytics.llm.storage import stored


def merge_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """``labels`` (each row's smallest known fellow) after also linking rows ``left`` and ``right``."""
    while True:
        a, b = labels[left], labels[right]
        apart = a != b
        if not apart.any():
            return labels
        a, b, left, right = a[apart], b[apart], left[apart], right[apart]
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(labels, shorter := labels[labels]):
            labels = shorter


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every node that has a link.

    ``links`` has two columns of one ordered type; loops, repeats and either direction are fine.
    Returns ``node, component``: ``component`` is the smallest node reachable, and that node itself
    has a row too.  No links give no rows.

    Each round points every node to the smallest neighbour of its neighbours, so paths halve and a
    handful of rounds joins long chains.  Links stay one row per node and are never gathered."""
    a, b = (F.col(c) for c in links.columns)
    edges = stored(links.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("to")).distinct(),
                   "links")
    seen = None
    while (state := _fingerprint(edges)) != seen:
        seen = state
        lowest = edges.groupBy("node").agg(F.min("to").alias("low"))
        # Every link's larger end moves to the smallest neighbour of its smaller end ...
        lifted = edges.join(lowest.withColumnRenamed("node", "to"), "to", "left").select(
            "node", F.coalesce("low", "to").alias("to"))
        # ... then all smaller neighbours of a node gather at the smallest of them.
        lowest = lifted.groupBy("node").agg(F.min("to").alias("low"))
        moved = lifted.join(lowest, "node").select(
            F.explode(F.array(F.struct("node", F.col("low").alias("to")),
                              F.struct(F.col("to").alias("node"), F.col("low").alias("to")))).alias("e"))
        edges = stored(moved.select("e.*").where("node != to").distinct(), "links")
    return edges.select("node", F.col("to").alias("component")).unionByName(
        edges.select(F.col("to").alias("node"), F.col("to").alias("component")).distinct())


def _fingerprint(edges: DataFrame) -> tuple:
    """Count and two hash sums: equal for equal link sets."""
    mix = lambda salt: F.sum(F.xxhash64("node", "to", F.lit(salt)).cast("decimal(20,0)"))
    return tuple(edges.agg(F.count("*"), mix(1), mix(2)).first())
