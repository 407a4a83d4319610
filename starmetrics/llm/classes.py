"""Cluster near duplicates into connected components without enumerating all pairs in a cluster."""

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, count, lit, pmod, xxhash64

from starmetrics.operators.components import connected_components
from starmetrics.operators.lookups import lookup
from starmetrics.scratch import materialize


class DisjointSets:
    """Task-local union-find, used so that a task emits fewer edges than it has items."""

    def __init__(self, size: int) -> None:
        self._roots = np.arange(size)

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        while (is_disjoint := self._roots[left] != self._roots[right]).any():
            left = self._roots[left[is_disjoint]]
            right = self._roots[right[is_disjoint]]
            np.minimum.at(self._roots, np.maximum(left, right), np.minimum(left, right))
            while ((grandparents := self._roots[self._roots]) != self._roots).any():
                self._roots = grandparents

    def representatives(self, labels: np.ndarray) -> np.ndarray:
        """Return the minimum label in each item's set."""
        min_labels = labels.copy()
        np.minimum.at(min_labels, self._roots, labels)
        return min_labels[self._roots]


def assign_shards(entries: DataFrame, size: int) -> DataFrame:
    """Add ``shard``, ``pieces`` (the shard's split count) and ``piece`` (a salt) to each (``node``, ``bucket``) entry.

    Each bucket maps to one shard, and each piece holds at most about ``size`` entries. Shards are half full on
    average, so only those with a hot bucket are split. ``entries`` is read three times and should be materialized.
    """
    entries = entries.withColumn(
        "shard", pmod("bucket", lit(max(1, math.ceil(2 * entries.count() / size))))
    )
    piece_counts = entries.groupBy("shard").agg(ceil(count("*") / size).alias("pieces"))
    entries = lookup(
        entries, materialize(piece_counts.where("pieces > 1")), ["shard"], "left"
    ).fillna({"pieces": 1})
    return entries.withColumn("piece", pmod(xxhash64("node"), "pieces"))


def with_component_ids(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``component_id``, the minimum ``smallest_id`` in each node's connected component, including its own.

    ``nodes`` should be materialized, with one row per ``node``. ``edges`` has two columns of node ids.
    """
    components = connected_components(edges).toDF("node", "root")
    node_roots = components.union(
        components.select("root").distinct().selectExpr("root AS node", "root")
    )
    connected_nodes = materialize(
        nodes.select("node", "smallest_id").join(node_roots, "node")
    )
    min_ids = connected_nodes.groupBy("root").agg(
        F.min("smallest_id").alias("component_id")
    )
    labels = materialize(
        lookup(connected_nodes, min_ids, ["root"]).select("node", "component_id")
    )
    return nodes.join(labels, "node", "left").withColumn(
        "component_id", coalesce("component_id", "smallest_id")
    )
