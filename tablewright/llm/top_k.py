"""Exact top-k inner product search using three-phase uniform threshold (TPUT; Cao and Wang, 2004).

Candidates are partitioned into tiles, and their dimensions into slices. For a given query, each
(tile, slice) pair yields a list of partial scores, which sum to each candidate's full score. Lists
are distributed to tasks by tile and slice, and each uses only the dimensions of its own slice.

1. Score the top candidates of every list exactly. The k-th best score is a safe cutoff.
2. Send the cutoff to every list. A candidate that reaches it has a partial score of at least
   ``cutoff / slices``, so lists report their partial scores down to a uniform threshold below that.
   Prune candidates whose upper bound, using the threshold for missing scores, is below the cutoff.
3. Look up the vectors of remaining candidates with missing partial scores and score them exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.columns import as_column
from tablewright.errors import ConfigError
from tablewright.llm.arrays import Batches, consecutive_groups, pack_lists
from tablewright.llm.frames import (
    cast_id,
    partition_and_sort,
    materialize,
    store_numbered,
)
from tablewright.llm.vectors import as_matrices, pack_tiles, unpack_tiles

# Squared norms below this limit keep every score, threshold and bound from overflowing int64.
MAX_SQUARED_LENGTH = 2**61

_ENTRIES_PER_STRIP = 1 << 20
# Each list returns this many top candidates per score that its tile contributes to the cutoff.
_HEAD_DEPTH_FACTOR = 4
# Top-k selection first narrows the search using the maximum of each group of this many scores.
_GROUP_SIZE = 16
# Sentinel score for excluded pairs. It is below every threshold and exact as a float.
_EXCLUDED_SCORE = -2 * MAX_SQUARED_LENGTH

# A strip is the score matrix of one tile against a chunk of a block's queries at offset ``start``.
# ``places`` is a compressed bitmask of its (query, candidate) pairs.
_STRIP_SCHEMA = "block BIGINT, tile BIGINT, start BIGINT, places BINARY"
_REPORT_SCHEMA = (
    f"{_STRIP_SCHEMA}, excess BINARY, dtype STRING,"
    " queries ARRAY<STRUCT<row BIGINT, id BIGINT, cutoff BIGINT>>, ids ARRAY<BIGINT>"
)
_SCORE_SCHEMA = "query BIGINT, query_id BIGINT, vec_id BIGINT, score BIGINT"


def to_integers(vector: Column, scale: float) -> Column:
    """Quantize each component to ``floor(scale * x)``. Non-finite components become null."""

    def quantize(component: Column) -> Column:
        value = component.cast("double") * scale
        return F.when(F.abs(value) < 2.0**62, F.floor(value))

    return F.transform(vector, quantize)


def top_k_search(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    skip_own_id: bool = True,
    slices: int = 2,
    tile_rows: int = 8192,
    id: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """Return each query's top ``k`` inner products as ``(query_id, rank, vec_id, score)`` rows.

    Both inputs must hold integer vectors; see ``to_integers``. Ties are broken by ascending id.
    A query has fewer than ``k`` results only if there are too few candidates. ``skip_own_id``
    excludes candidates with the same id as the query.

    Shorter vectors are zero-padded. Duplicate rows count as separate queries and candidates.
    Rows are dropped if their id, their vector or any component is null, or if their squared norm
    is at least ``MAX_SQUARED_LENGTH``.
    """
    if min(k, slices, tile_rows) < 1:
        raise ConfigError("k, slices and tile_rows must be positive")
    queries = _filter_valid_vectors(queries, id, vector)
    candidates = _filter_valid_vectors(candidates, id, vector)
    tiles, n_tiles = pack_tiles(candidates, "row", tile_rows)
    score_lists = partial(_score_lists, skip_own_id=skip_own_id)

    def pack_query_blocks(queries_df: DataFrame) -> DataFrame:
        return pack_tiles(queries_df, "row", tile_rows)[0].toDF("block", "queries")

    def join_tile_slices(blocks: DataFrame) -> DataFrame:
        tile_ids = F.explode(F.sequence(F.lit(0), F.lit(n_tiles - 1).cast("long")))
        replicated = _slice_vectors(blocks, "queries", slices).withColumn(
            "tile", tile_ids
        )
        return replicated.join(
            _slice_vectors(tiles, "members", slices).hint("merge"), ["tile", "slice"]
        )

    blocks, depth = pack_query_blocks(queries), min(k, 2 * k // n_tiles + 1)
    mark_top = partial(_mark_top_candidates, lists=score_lists, depth=depth)
    initial_scores = _rescore_candidates(
        join_tile_slices(blocks).mapInArrow(mark_top, _STRIP_SCHEMA),
        blocks,
        tiles,
        depth,
    )
    cutoffs = _select_top_k(initial_scores, k, F.desc("score")).filter(
        F.col("rank") == k
    )
    cutoffs = cutoffs.select(
        F.col("query").alias("row"), F.col("score").alias("cutoff")
    )

    blocks = pack_query_blocks(
        materialize(queries.join(cutoffs, "row", "left"), "cutoffs")
    )
    report_scores = partial(_report_entries, lists=score_lists, slices=slices)
    reports = join_tile_slices(blocks).mapInArrow(report_scores, _REPORT_SCHEMA)
    merged = partition_and_sort(reports, "block", "tile", "start").mapInArrow(
        partial(_merge_reports, slices=slices, k=k),
        f"{_STRIP_SCHEMA}, known ARRAY<STRUCT<{_SCORE_SCHEMA}>>",
    )
    merged = materialize(merged, "entries")

    rescored = _rescore_candidates(
        merged.filter(F.isnotnull("places")), blocks, tiles, k
    )
    scores = merged.select(F.inline("known")).union(rescored)
    top_k = _select_top_k(scores, k, F.desc("score"), F.asc("vec_id"))
    return top_k.select("query_id", "rank", "vec_id", "score")


def _filter_valid_vectors(df: DataFrame, id: str, vector: str) -> DataFrame:
    if not df.select(as_column(vector)).dtypes[0][1].endswith("int>"):
        raise ConfigError(f"{vector} must be an array of integers; see to_integers")
    df = df.select(
        cast_id(id).alias("id"), as_column(vector).cast("array<long>").alias("vector")
    )
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    # Filter after materializing; filtering first would evaluate a derived vector column twice.
    materialized = store_numbered(
        df.filter(F.isnotnull("id")).withColumn("squared", squared_norm), "vectors"
    )
    return materialized.filter(F.col("squared") < MAX_SQUARED_LENGTH).drop("squared")


def _select_top_k(scores: DataFrame, k: int, *order: Column) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy("query").orderBy(*order))
    return scores.withColumn("rank", rank).filter(F.col("rank") <= k)


def _slice_vectors(packed: DataFrame, column: str, slices: int) -> DataFrame:
    """Explode each row into one row per ``slice``, keeping only that slice's vector dimensions."""

    def slice_member(member: Column) -> Column:
        components = F.filter(
            member["vector"], lambda _, index: index % slices == F.col("slice")
        )
        return member.withField("vector", components)

    exploded = packed.withColumn(
        "slice", F.explode(F.sequence(F.lit(0), F.lit(slices - 1)))
    )
    return exploded.withColumn(column, F.transform(column, slice_member))


def _rescore_candidates(
    strips: DataFrame, blocks: DataFrame, tiles: DataFrame, count: int
) -> DataFrame:
    """Return the top ``count`` exact scores per query and tile for pairs marked in ``strips``."""
    strip_masks = F.collect_list(F.struct("start", "places")).alias("wanted")
    return (
        strips.groupBy("block", "tile")
        .agg(strip_masks)
        .join(blocks.hint("merge"), "block")
        .join(tiles.hint("merge"), "tile")
        .mapInArrow(partial(_score_marked_pairs, count=count), _SCORE_SCHEMA)
    )


def _to_exact_matrices(
    queries: pa.RecordBatch, tile: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray]:
    """Return query and candidate matrices in the fastest dtype that keeps inner products exact."""
    query_matrix, candidate_matrix = as_matrices(queries["vector"], tile["vector"])
    score_bound = (
        int(np.abs(query_matrix).max())
        * int(np.abs(candidate_matrix).max())
        * query_matrix.shape[1]
    )
    dtype = (
        np.float32
        if score_bound < 2**24
        else np.float64 if score_bound < 2**53 else np.int64
    )
    return query_matrix.astype(dtype), candidate_matrix.astype(dtype)


def _score_lists(batches: Batches, skip_own_id: bool) -> Iterator[tuple]:
    """Yield the key, slice id, queries, tile and partial scores of each strip."""
    columns = "block", "tile", "slice", "queries", "members"
    for block_id, tile_id, slice_id, queries, tile in unpack_tiles(batches, *columns):
        # Sort so that a mask index refers to the same pair in every task.
        queries = queries.sort_by("row")
        tile = tile.sort_by("row")
        query_matrix, candidate_matrix = _to_exact_matrices(queries, tile)
        ids = tile["id"].to_numpy()
        self_match_cols = np.flatnonzero(
            np.isin(ids, queries["id"].to_numpy()) & skip_own_id
        )
        step = _ENTRIES_PER_STRIP // len(tile) + 1
        for start in range(0, len(queries), step):
            key = {"block": [block_id], "tile": [tile_id], "start": [start]}
            strip_queries = queries.slice(start, step)
            partial_scores = query_matrix[start : start + step] @ candidate_matrix.T
            query_idx, match_idx = _nonzero_indices(
                strip_queries["id"].to_numpy()[:, None] == ids[self_match_cols]
            )
            partial_scores[query_idx, self_match_cols[match_idx]] = _EXCLUDED_SCORE
            yield key, slice_id, strip_queries, tile, partial_scores


def _mark_top_candidates(batches: Batches, lists: partial, depth: int) -> Batches:
    """Yield bitmasks of the top candidates in each list of partial scores."""
    for key, _, _, _, partial_scores in lists(batches):
        top_idx = _top_k_indices(partial_scores, _HEAD_DEPTH_FACTOR * depth)
        is_top = np.zeros(partial_scores.size, bool)
        is_top[top_idx] = partial_scores.take(top_idx) > _EXCLUDED_SCORE
        yield pa.record_batch(key | {"places": [_pack_mask(is_top)]})


def _top_k_indices(scores: np.ndarray, count: int) -> np.ndarray:
    """Return the flat indices of the ``count`` highest scores in each row.

    Only the ``count`` groups with the highest maxima and any ungrouped columns need searching.
    """
    n_rows, n_cols = scores.shape
    n_groups = n_cols // _GROUP_SIZE
    columns = np.broadcast_to(np.arange(n_cols), scores.shape)
    if n_groups > count:
        n_grouped_cols = n_groups * _GROUP_SIZE
        maxima = (
            scores[:, :n_grouped_cols]
            .reshape(n_rows, _GROUP_SIZE, n_groups)
            .max(axis=1)
        )
        top_groups = np.argpartition(maxima, -count)[:, -count:]
        columns = np.hstack(
            [
                *(top_groups + n for n in range(0, n_grouped_cols, n_groups)),
                columns[:, n_grouped_cols:],
            ]
        )
    flat_idx = columns + n_cols * np.arange(n_rows)[:, None]
    kth = max(flat_idx.shape[1] - count, 0)
    return np.take_along_axis(
        flat_idx, np.argpartition(scores.take(flat_idx), kth)[:, kth:], axis=1
    )


def _pruning_bounds(
    queries: pa.RecordBatch, slices: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's cutoff and partial score threshold as column vectors."""
    cutoff = queries["cutoff"].fill_null(-MAX_SQUARED_LENGTH).to_numpy()[:, None]
    # Using half the per-slice cutoff reports more partial scores but gives much tighter bounds.
    return cutoff, (cutoff - np.abs(cutoff) // 2) // slices


def _report_entries(batches: Batches, lists: partial, slices: int) -> Batches:
    """Yield partial scores that reach the threshold as deltas from it. Slice 0 includes the ids."""
    for key, slice_id, queries, tile, partial_scores in lists(batches):
        threshold = _pruning_bounds(queries, slices)[1]
        # The cast is safe: a threshold large enough to be rounded is outside the score range.
        is_reported = partial_scores >= threshold.astype(partial_scores.dtype)
        flat_idx = np.flatnonzero(is_reported)
        excess = partial_scores.take(flat_idx).astype(np.int64) - threshold.take(
            flat_idx // len(tile)
        )
        excess = excess.astype(np.min_scalar_type(excess.max(initial=0)))
        query_structs = queries.select(["row", "id", "cutoff"]).to_struct_array()
        columns = {
            "places": [_pack_mask(is_reported)],
            "excess": [excess.tobytes()],
            "dtype": [excess.dtype.str],
            "queries": pack_lists(query_structs, [0, 0 if slice_id else len(queries)]),
            "ids": pack_lists(tile["id"], [0, 0 if slice_id else len(tile)]),
        }
        yield pa.record_batch(key | columns)


def _merge_reports(batches: Batches, slices: int, k: int) -> Batches:
    """Yield each strip's top fully reported scores and a mask of the pairs that need rescoring."""
    for reports in consecutive_groups(batches, "block", "tile", "start"):
        queries = pa.RecordBatch.from_struct_array(reports["queries"].flatten())
        ids = reports["ids"].flatten().to_numpy()
        cutoff, threshold = _pruning_bounds(queries, slices)
        upper_bounds = np.repeat(slices * (threshold - 1), len(ids))
        is_complete = np.ones(len(upper_bounds), bool)
        for report in reports.select(["places", "excess", "dtype"]).to_pylist():
            is_reported = _unpack_mask(report["places"])[: len(upper_bounds)]
            excess = np.frombuffer(report["excess"], report["dtype"]).astype(np.int64)
            np.add.at(upper_bounds, np.flatnonzero(is_reported), excess + 1)
            is_complete &= is_reported
        upper_bounds = upper_bounds.reshape(-1, len(ids))
        is_complete = is_complete.reshape(-1, len(ids))
        may_reach_cutoff = upper_bounds >= cutoff

        query_idx, candidate_idx = _nonzero_indices(may_reach_cutoff & is_complete)
        exact_scores = _top_pairs_per_query(
            queries,
            query_idx,
            ids[candidate_idx],
            upper_bounds[query_idx, candidate_idx],
            k,
        )
        needs_rescore = may_reach_cutoff & ~is_complete
        columns = {
            "places": pa.array(
                [_pack_mask(needs_rescore) if needs_rescore.any() else None],
                pa.binary(),
            ),
            "known": pack_lists(exact_scores.to_struct_array(), [0, len(exact_scores)]),
        }
        yield pa.record_batch(
            reports.select(["block", "tile", "start"])[:1].to_pydict() | columns
        )


def _score_marked_pairs(batches: Batches, count: int) -> Batches:
    """Compute exact inner products for the marked pairs only."""
    for queries, tile, strip_masks in unpack_tiles(
        batches, "queries", "members", "wanted"
    ):
        queries = queries.sort_by("row")
        tile = tile.sort_by("row")
        query_matrix, candidate_matrix = _to_exact_matrices(queries, tile)
        for masks in consecutive_groups([strip_masks.sort_by("start")], "start"):
            marked = reduce(
                np.logical_or, map(_unpack_mask, masks["places"].to_pylist())
            )
            query_idx, candidate_idx = np.divmod(np.flatnonzero(marked), len(tile))
            query_idx += masks["start"][0].as_py()
            n_chunks = len(query_idx) * query_matrix.shape[1] // _ENTRIES_PER_STRIP + 1
            pairs = zip(
                np.array_split(query_idx, n_chunks),
                np.array_split(candidate_idx, n_chunks),
            )
            scores = np.concatenate(
                [np.vecdot(query_matrix[q], candidate_matrix[c]) for q, c in pairs]
            )
            scores = scores.astype(np.int64)
            yield _top_pairs_per_query(
                queries, query_idx, tile["id"].to_numpy()[candidate_idx], scores, count
            )


def _nonzero_indices(marked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Like ``np.nonzero``, but several times faster on a matrix because it scans the flat view."""
    return np.unravel_index(np.flatnonzero(marked), marked.shape)


def _pack_mask(marked: np.ndarray) -> bytes:
    return pa.compress(np.packbits(marked), "zstd", asbytes=True)


def _unpack_mask(packed: bytes) -> np.ndarray:
    """Decompress a bitmask into a flat, row-major boolean array padded to a multiple of 8."""
    bits = pa.input_stream(pa.py_buffer(packed), compression="zstd").read()
    return np.unpackbits(np.frombuffer(bits, np.uint8)).view(bool)


def _top_pairs_per_query(
    queries: pa.RecordBatch,
    query: np.ndarray,
    ids: np.ndarray,
    scores: np.ndarray,
    count: int,
) -> pa.RecordBatch:
    """Return the top ``count`` pairs for each query. Input pairs must be sorted by query."""
    top_idx = _limit_per_query(query, np.lexsort([ids, -scores, query]), count)
    columns = {
        "query": queries["row"].take(query[top_idx]),
        "query_id": queries["id"].take(query[top_idx]),
        "vec_id": ids[top_idx],
        "score": scores[top_idx],
    }
    return pa.record_batch(columns)


def _limit_per_query(query: np.ndarray, order: np.ndarray, count: int) -> np.ndarray:
    """Return the first ``count`` indices of ``order`` per query. Both must be sorted by query."""
    return order[np.arange(len(query)) - np.searchsorted(query, query) < count]
