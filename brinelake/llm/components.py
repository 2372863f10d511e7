"""Connected components of a graph too large for one machine."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brinelake.storage import stored


def spanning(nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each node, the least one that it reaches over the pairs (a, b)."""
    label = np.arange(nodes)
    while True:
        new = label.copy()
        np.minimum.at(new, a, label[b])
        np.minimum.at(new, b, label[a])
        new = new[new]
        if (new == label).all():
            return label
        label = new


def _toward_least(links: DataFrame, larger_only: bool) -> DataFrame:
    """Link each node's neighbours to the least node among them and itself.

    With `larger_only`, a node passes on its larger neighbours alone, else its smaller
    ones and itself. Links run from the larger node (`a`) to the smaller (`b`).
    """
    near = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger_only else links
    least = near.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    passed = near.join(least, "a").where("b > a" if larger_only else "b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return passed if larger_only else passed.unionByName(least.select("a", F.col("least").alias("b")))


def components(links: DataFrame) -> DataFrame:
    """For each node of the links (columns `a`, `b`, both long), the least node it reaches.

    Returns node and component, without nodes that have no link to another. Each step
    replaces the links by as many or fewer that reach further, until every node links
    to the least one; that takes a number of steps near the logarithm of the longest
    path. Every step's links are stored in the shared folder.
    """
    now = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        before = state
        now = stored(_toward_least(_toward_least(now, True), False).distinct(), "links")
