"""Connected components of a graph given by its links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse.llm.skew import join_fresh


def spanning_links(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Replace the links a-b by one link from each node to the smallest node it is connected with."""
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = at[: len(a)], at[len(a) :]
    label = np.arange(len(nodes))
    while True:
        low = np.minimum(label[left], label[right])
        new = label.copy()
        for end in (label[left], label[right], left, right):
            np.minimum.at(new, end, low)
        new = new[new]
        if np.array_equal(new, label):
            break
        label = new
    other = label != np.arange(len(nodes))
    return nodes[other], nodes[label[other]]


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node, as rows (node, root); roots themselves have no row.

    ``links`` has two columns of node ids. Alternates between tying every node's larger neighbours and its
    smaller ones to the smallest of them, until all nodes of a component hang on its smallest one. That takes
    a number of steps in the order of the logarithm of the nodes. Each step is checkpointed.
    """
    a, b = (F.col(f"`{c}`") for c in links.columns)
    links = links.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).distinct().checkpoint()
    before = None
    while True:
        both = links.unionByName(links.select(F.col("root").alias("node"), F.col("node").alias("root")))
        lowest = both.groupBy("node").agg(F.min("root").alias("low")).select("node", F.least("node", "low").alias("low"))
        larger = join_fresh(both, lowest, "node").where("root > node").select(F.col("root").alias("node"), F.col("low").alias("root")).distinct()
        lowest = larger.groupBy("node").agg(F.min("root").alias("low"))
        smaller = join_fresh(larger, lowest, "node").where("root > low").select(F.col("root").alias("node"), F.col("low").alias("root"))
        links = smaller.union(lowest).distinct().checkpoint()
        now = links.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(20,0)"))).first()
        if now == before:
            return links
        before = now
