"""Cluster similar members within groups of any size without materializing all pairs."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.llm.arrays import Batches, consecutive_groups
from tablewright.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    merge_labels,
    with_component,
)
from tablewright.llm.frames import partition_and_sort, materialize
from tablewright.skew import skew_join_aggregate

# Takes member payloads and returns a function that selects the candidates similar to one member.
Comparison = Callable[[pa.Array], Callable[[int, np.ndarray], np.ndarray]]

_TILES_PER_BATCH = 256


def connect_within_groups(
    members: DataFrame, payloads: DataFrame, comparison: Comparison
) -> DataFrame:
    """Return the ``connected_components`` of all similar pairs that share a group.

    ``members`` has columns ``group``, ``node`` and ``load`` (the fraction of a block the node uses).
    ``payloads`` has the binary ``payload`` of each ``node``. Each task compares one tile (a pair of
    blocks) at a time, skips pairs that are already connected, and emits at most one edge per member.

    The first pass compares only adjacent blocks in a ring. This fully resolves groups of up to three
    blocks and connects most of a larger group in linear time. The second pass compares members
    outside their group's largest component against all blocks of the group, so no edge is missed.
    """
    find_edges = partial(_link_tiles, payloads=payloads, comparison=comparison)
    block_counts = members.groupBy("group").agg(F.ceil(F.sum("load")).alias("blocks"))
    members = materialize(
        skew_join_aggregate(members, block_counts, "group"), "members"
    )

    block = _assign_block(F.col("blocks"))
    n_blocks = F.col("blocks")
    ring = F.when(n_blocks > 2, F.array(block, (block + 1) % n_blocks)).otherwise(
        F.array(F.lit(0))
    )
    components = connected_components(
        find_edges(members.withColumn("component", F.col("node")), ring)
    )

    large_groups = members.filter(n_blocks > 3)
    if large_groups.isEmpty():
        return components
    unresolved = materialize(
        _with_main_component(with_component(large_groups, components)), "unsettled"
    )
    if unresolved.isEmpty():
        return components
    return connected_components(
        components.union(find_edges(unresolved, _cross_component_tile_ids()))
    )


def _assign_block(n_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("node"), n_blocks)


def _with_main_component(members: DataFrame) -> DataFrame:
    """Return the members of groups that span multiple components.

    Adds each group's largest component as ``main``, and block counts ``inside`` and ``outside`` it.
    """
    component_loads = members.groupBy("group", "component").agg(
        F.sum("load").alias("load")
    )
    group_stats = component_loads.groupBy("group").agg(
        F.max(F.struct("load", "component"))["component"].alias("main"),
        F.ceil(F.max("load")).alias("inside"),
        F.ceil(F.sum("load") - F.max("load")).alias("outside"),
    )
    return skew_join_aggregate(
        members, group_stats.filter(F.col("outside") > 0), "group", "inner"
    )


def _cross_component_tile_ids() -> Column:
    """Return a member's tile IDs, excluding tiles whose blocks are both in the main component."""
    inside = F.col("inside")
    outside = F.col("outside")
    is_main = F.col("component") == F.col("main")
    block = F.when(is_main, outside + _assign_block(inside)).otherwise(
        _assign_block(outside)
    )
    paired_blocks = F.sequence(
        F.lit(0), F.when(is_main, outside).otherwise(outside + inside) - 1
    )
    return F.transform(
        paired_blocks, lambda b: F.greatest(block, b) * outside + F.least(block, b)
    )


def _link_tiles(
    members: DataFrame, tiles: Column, payloads: DataFrame, comparison: Comparison
) -> DataFrame:
    tiled_members = members.join(payloads, "node").select(
        "group", F.explode(tiles).alias("tile"), "component", "payload"
    )

    def emit_edges(batches: Batches) -> Batches:
        tiles = consecutive_groups(batches, "group", "tile")
        for edges in batched(
            (_spanning_links(t, comparison) for t in tiles), _TILES_PER_BATCH
        ):
            nodes, components = np.concatenate(edges, axis=1)
            yield pa.record_batch({"node": nodes, "component": components})

    return partition_and_sort(tiled_members, "group", "tile").mapInArrow(
        emit_edges, EDGE_SCHEMA
    )


def _spanning_links(tile: pa.RecordBatch, comparison: Comparison) -> np.ndarray:
    initial_labels = tile["component"].to_numpy()
    labels = initial_labels.copy()
    find_similar = comparison(tile["payload"])
    for member in range(len(labels) - 1):
        candidates = member + np.flatnonzero(labels[member:] != labels[member])
        if not len(candidates):
            break
        merge_labels(labels, member, find_similar(member, candidates))
    return np.stack([initial_labels, labels])[:, initial_labels != labels]
