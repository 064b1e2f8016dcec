"""Embedding deduplication by exact cosine similarity, with an int8-quantised candidate filter.

Each unit vector is ``scale * code`` plus a residual whose norm is the quantisation *error*. The
cosine similarity of two vectors differs from the dot product of their scaled codes by at most
``e + f + e * f`` for errors ``e`` and ``f``. Every pair of tiles is compared using the codes, which
take a quarter of the bytes. Full vectors are shuffled only for the few rows that still have a
candidate match under this bound, and only those pairs are recomputed.

The search is exhaustive, so the number of dot products is quadratic in the number of distinct
vectors. Tasks return counts and a spanning forest rather than the matching pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.columns import as_column
from tablewright.errors import ConfigError
from tablewright.llm.arrays import Batches, consecutive_groups, pack_lists
from tablewright.llm.components import (
    connected_components,
    merge_labels,
    with_component,
)
from tablewright.llm.frames import (
    join_results,
    cast_id,
    partition_and_sort,
    materialize,
    store_numbered,
)
from tablewright.llm.vectors import as_matrices, is_finite, pack_tiles, unpack_tiles
from tablewright.skew import skew_join_aggregate, get_shuffle_partitions

_MAX_QUANTISED_VALUE = 127
_PRODUCTS_PER_STRIP = 1 << 20
# Larger than any floating-point rounding error in evaluating the bound.
_ROUNDING_TOLERANCE = 1e-5


def find_embedding_duplicates(
    df: DataFrame,
    threshold: float = 0.95,
    *,
    tile_rows: int = 8192,
    id: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """Group near-duplicate embeddings, adding ``n_links``, ``component_id`` and ``kept``.

    Two rows match if their cosine similarity, in double precision, is at least ``threshold``.
    ``n_links`` counts a row's direct matches, ``component_id`` is the smallest id in its connected
    component, and ``kept`` is true if that is the row's own id.

    Null, empty and zero vectors, and those with a null or non-finite element, match nothing.
    Shorter vectors are zero-padded. Duplicate rows match each other, but a shared id alone is not
    a match. Null ids sort last.
    """
    if not 0 < threshold <= 1 or tile_rows < 1:
        raise ConfigError(
            "the threshold must be above 0 and at most 1, and tile_rows positive"
        )
    embedding = as_column(vector)
    is_valid = is_finite(embedding) & F.exists(embedding, lambda x: x != 0)
    vectors = df.filter(is_valid).select(
        cast_id(id).alias("id"), embedding.alias("vector")
    )
    vectors = vectors.groupBy("vector").agg(
        F.min("id").alias("id"), F.count("*").alias("copies")
    )
    nodes = store_numbered(vectors, "distinct_vectors").withColumnRenamed("row", "node")

    candidates = _find_candidate_nodes(nodes, threshold, tile_rows).join(nodes, "node")
    verified = partition_and_sort(candidates, "pair").mapInArrow(
        partial(_verify_candidates, threshold=threshold),
        "node BIGINT, partner BIGINT, links BIGINT",
    )
    verified = materialize(verified, "confirmed")
    labelled = with_component(
        nodes, connected_components(verified.select("node", "partner"))
    )
    min_ids = labelled.groupBy("component").agg(F.min("id").alias("component_id"))
    counts = verified.groupBy("node").agg(F.sum("links").alias("links"))
    n_links = F.coalesce("links", F.lit(0)) + F.col("copies") - 1
    results = skew_join_aggregate(
        labelled.join(counts, "node", "left"), min_ids, "component"
    ).select(F.col("vector").alias("key"), n_links.alias("n_links"), "component_id")
    component_id = F.coalesce("component_id", cast_id(id))
    return join_results(df, embedding, results).withColumns(
        {
            "n_links": F.coalesce("n_links", F.lit(0)),
            "component_id": component_id,
            "kept": cast_id(id).eqNullSafe(component_id),
        }
    )


def quantise(vectors: np.ndarray) -> pa.RecordBatch:
    """Normalise and quantise non-zero vectors to int8, returning ``code``, ``scale`` and ``error``."""
    scaled = _rescale_vectors(vectors)
    unit_vectors = scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
    scales = np.abs(unit_vectors).max(axis=1) / _MAX_QUANTISED_VALUE
    codes = np.rint(unit_vectors / scales[:, None]).astype(np.int8)
    errors = np.linalg.norm(unit_vectors - codes * scales[:, None], axis=1)
    code_lists = pack_lists(codes.ravel(), np.arange(len(codes) + 1) * codes.shape[1])
    return pa.record_batch({"code": code_lists, "scale": scales, "error": errors})


def find_candidate_pairs(
    left: pa.RecordBatch, right: pa.RecordBatch | None, threshold: float
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield ``left`` rows with the ``right`` rows whose cosine upper bound meets ``threshold``.

    If ``right`` is None, each row is compared with the subsequent rows of ``left``.
    """
    is_self_join = right is None
    right = left if right is None else right
    left_codes, right_codes = as_matrices(left["code"], right["code"])
    # NumPy's matmul is only fast for floats, so use a float type that holds the integer sums exactly.
    dtype = (
        np.float32
        if left_codes.shape[1] * _MAX_QUANTISED_VALUE**2 < 2**24
        else np.float64
    )
    left_codes = left_codes.astype(dtype)
    right_codes = right_codes.astype(dtype)
    left_scales = left["scale"].to_numpy()
    right_scales = right["scale"].to_numpy().astype(dtype)
    left_slack = 1 + left["error"].to_numpy()
    right_slack = 1 + right["error"].to_numpy()
    cutoff = 1 + threshold - _ROUNDING_TOLERANCE
    strip_rows = _PRODUCTS_PER_STRIP // len(right) + 1
    for start in range(0, len(left), strip_rows):
        strip = slice(start, start + strip_rows)
        products = left_codes[strip] @ right_codes.T
        products *= right_scales
        if is_self_join:
            products[np.tri(*products.shape, start, bool)] = -np.inf
        max_bounds = (
            products.max(axis=1) * left_scales[strip]
            + left_slack[strip] * right_slack.max()
        )
        for row in start + np.flatnonzero(max_bounds >= cutoff):
            bounds = (
                products[row - start] * left_scales[row] + left_slack[row] * right_slack
            )
            if len(candidates := np.flatnonzero(bounds >= cutoff)):
                yield row, candidates


def _find_candidate_nodes(
    nodes: DataFrame, threshold: float, tile_rows: int
) -> DataFrame:
    """For each ``pair`` of tiles, find the nodes in either tile that may match one in the other."""
    quantised = nodes.select("node", "vector").mapInArrow(
        _quantise_nodes, "code ARRAY<TINYINT>, scale DOUBLE, error DOUBLE, node BIGINT"
    )
    tiles, num_tiles = pack_tiles(materialize(quantised, "codes"), "node", tile_rows)
    tile = F.col("tile")
    first = F.lit(0).cast("long")
    last = F.lit(num_tiles - 1)
    left_pair_ids = F.transform(
        F.sequence(tile, last), lambda other: tile * num_tiles + other
    )
    right_pair_ids = F.transform(
        F.sequence(first, tile), lambda other: other * num_tiles + tile
    )
    left = tiles.select(
        F.explode(left_pair_ids).alias("pair"), F.col("members").alias("left")
    )
    right = tiles.select(
        F.explode(right_pair_ids).alias("pair"), F.col("members").alias("right")
    )
    # These rows are few but expensive to process, so prevent broadcasting and partition coalescing.
    pairs = left.repartition(get_shuffle_partitions(nodes), "pair").join(
        right.hint("merge"), "pair"
    )
    return pairs.mapInArrow(
        partial(_screen_tile_pairs, threshold=threshold, tiles=num_tiles),
        "pair BIGINT, node BIGINT, is_right BOOLEAN",
    )


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale each row by a power of two, which is exact, to avoid overflow or underflow in its norm."""
    vectors = vectors.astype(np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _quantise_nodes(batches: Batches) -> Batches:
    for batch in batches:
        yield quantise(*as_matrices(batch["vector"])).append_column(
            "node", batch["node"]
        )


def _screen_tile_pairs(batches: Batches, threshold: float, tiles: int) -> Batches:
    for pair, left, right in unpack_tiles(batches, "pair", "left", "right"):
        is_self_join = pair // tiles == pair % tiles
        nodes = (
            left["node"]
            if is_self_join
            else pa.concat_arrays([left["node"], right["node"]])
        )
        is_candidate = np.zeros(len(nodes), bool)
        right_offset = 0 if is_self_join else len(left)
        for row, right_rows in find_candidate_pairs(
            left, None if is_self_join else right, threshold
        ):
            is_candidate[row] = is_candidate[right_offset + right_rows] = True
        indices = np.flatnonzero(is_candidate)
        columns = {"node": nodes.take(indices), "is_right": indices >= len(left)}
        yield pa.record_batch({"pair": np.full(len(indices), pair), **columns})


def _verify_candidates(batches: Batches, threshold: float) -> Batches:
    """Yield, per tile pair, each matched node's ``links`` count and a ``partner`` in its component."""
    for candidates in consecutive_groups(batches, "pair"):
        candidates = candidates.sort_by("is_right")
        vectors = _rescale_vectors(*as_matrices(candidates["vector"]))
        norms = np.linalg.norm(vectors, axis=1)
        quantised = quantise(vectors)
        right_offset = (
            candidates["is_right"].false_count
            if candidates["is_right"].true_count
            else 0
        )
        sides = (
            (quantised.slice(0, right_offset), quantised.slice(right_offset))
            if right_offset
            else (quantised, None)
        )

        copies = candidates["copies"].to_numpy()
        labels = candidates["node"].to_numpy().copy()
        match_counts = np.zeros(len(candidates), np.int64)
        for row, right_rows in find_candidate_pairs(*sides, threshold):
            right_rows += right_offset
            cosines = (
                vectors[right_rows] @ vectors[row] / (norms[right_rows] * norms[row])
            )
            matches = right_rows[cosines >= threshold]
            match_counts[row] += copies[matches].sum()
            match_counts[matches] += copies[row]
            merge_labels(labels, row, matches)
        results = pa.record_batch(
            {"node": candidates["node"], "partner": labels, "links": match_counts}
        )
        yield results.filter(match_counts > 0)
