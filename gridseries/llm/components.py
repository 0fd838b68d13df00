"""Connected components: within one task, and across the cluster."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, when

from gridseries.session import materialize


def merge_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Add links to a forest in which every node points at the smallest of its component."""
    roots = roots.copy()
    while len(left):
        ends = np.stack([roots[left], roots[right]])
        apart = ends[:, ends[0] != ends[1]]
        left, right = apart.max(axis=0), apart.min(axis=0)
        np.minimum.at(roots, left, right)
        while not np.array_equal(higher := roots[roots], roots):
            roots = higher
    return roots


def connected_components(links: DataFrame) -> DataFrame:
    """Turn links `(node, root)` with `node > root` into one row per node and its component's least.

    The least nodes themselves get no row. This alternates the small-star and large-star steps of
    Kiveris et al. (2014), which never add links and end in a polylogarithmic number of steps. A
    node's neighbours are never gathered: they are reduced to their minimum, and that is joined
    back from a checkpoint, where adaptive execution can split a hub.
    """
    links = materialize(links.select("node", "root").distinct())
    while True:
        parents = materialize(
            links.groupBy("node").agg(
                F.min("root").alias("least"), F.max("root").alias("most")
            )
        )
        # Small star: a node and its smaller neighbours all link to the least of them.
        moved = when(col("root") == col("least"), col("node")).otherwise(col("root"))
        if not parents.filter(col("least") != col("most")).isEmpty():
            joined = links.join(parents, "node")
            links = materialize(
                joined.select(moved, "least").toDF("node", "root").distinct()
            )
            parents = materialize(
                links.groupBy("node").agg(F.min("root").alias("least"))
            )
        elif links.join(
            parents.select(col("node").alias("root")), "root", "left_semi"
        ).isEmpty():
            return links
        # Large star: a node's larger neighbours link to its least neighbour instead.
        above = links.join(
            parents.select(col("node").alias("root"), "least"), "root", "left"
        )
        links = materialize(
            above.select("node", coalesce("least", "root").alias("root")).distinct()
        )
