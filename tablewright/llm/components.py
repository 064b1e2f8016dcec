"""Distributed connected components for graphs too large for a single task."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.llm.arrays import Batches
from tablewright.llm.frames import materialize
from tablewright.skew import skew_join_aggregate

EDGE_SCHEMA = "node BIGINT, component BIGINT"


def connected_components(
    edges: DataFrame, links_per_task: int = 1_000_000
) -> DataFrame:
    """Label each ``node`` with the smallest node in its ``component``, which is itself omitted.

    ``edges`` has two columns of non-null node ids. Two steps alternate until every component is a
    star graph: each task reduces its edges to stars, then every edge is redirected to the smallest
    neighbour of its target. The edge count never grows, and after the first step no node has more
    outgoing edges than there are tasks.
    """
    edges = materialize(edges.toDF("node", "component"), "links")
    num_partitions = edges.count() // links_per_task + 1
    edges = edges.repartition(num_partitions)
    while True:
        stars = materialize(
            edges.mapInArrow(_find_local_components, EDGE_SCHEMA), "stars"
        )
        if _are_disjoint_stars(stars):
            return stars
        min_neighbours = (
            stars.groupBy("node").agg(F.min("component")).toDF("component", "onward")
        )
        edges = (
            skew_join_aggregate(stars, min_neighbours, "component")
            .select("node", F.coalesce("onward", "component").alias("component"))
            .repartition(num_partitions, "node")
        )


def with_component(nodes: DataFrame, components: DataFrame) -> DataFrame:
    """Add each ``node``'s ``component``, defaulting to the node itself if not in ``components``."""
    joined = skew_join_aggregate(nodes, components, "node")
    return joined.withColumn("component", F.coalesce("component", "node"))


def merge_labels(labels: np.ndarray, node: int, neighbours: np.ndarray) -> None:
    """Merge the components of ``neighbours`` into that of ``node``, updating ``labels`` in place."""
    other_labels = labels[neighbours]
    if len(other_labels := other_labels[other_labels != labels[node]]):
        labels[np.isin(labels, other_labels)] = labels[node]


def _are_disjoint_stars(stars: DataFrame) -> bool:
    """Return whether every leaf appears only once and is not also the centre of a star."""
    roles = stars.selectExpr("stack(2, node, 1, component, 0) AS (node, leaf)")
    shared = roles.groupBy("node").agg(
        ((F.max("leaf") == 1) & (F.count("*") > 1)).alias("shared")
    )
    return shared.filter("shared").count() == 0


def _find_local_components(batches: Batches) -> Batches:
    edge_arrays = [
        np.column_stack([column.to_numpy() for column in batch.columns])
        for batch in batches
    ]
    if not edge_arrays:
        return
    nodes, edges = np.unique(np.concatenate(edge_arrays), return_inverse=True)
    parent = np.arange(len(nodes))
    while len(edges := edges[edges[:, 0] != edges[:, 1]]):
        np.minimum.at(parent, edges.max(axis=1), edges.min(axis=1))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        edges = parent[edges]
    is_leaf = nodes != nodes[parent]
    yield pa.record_batch({"node": nodes[is_leaf], "component": nodes[parent[is_leaf]]})
