import math
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tablewright.errors import ConfigError
from tablewright.llm import top_k
from tablewright.llm.embedding_duplicates import (
    find_embedding_duplicates,
    find_candidate_pairs,
    quantise,
)
from tablewright.llm.top_k import to_integers, top_k_search
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    documents,
    reference_connected_components,
)
from tests.support import assert_rows, final_plan

SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>"
EDGE_CASE_VECTORS = [
    (1000, None),
    (1005, []),
    (1010, [0.0, -0.0]),
    (1015, [1.0, None]),
    (1020, [1.0, math.nan]),
    (1025, [-math.inf, 1.0]),
    (1030, [0.5, -0.25]),
    (1030, [0.5, -0.25]),
    (1035, [1.0, -0.5, 0.0]),
    (1035, [-1.0]),
    (None, [2.0, -1.0]),
    (None, None),
]


def is_finite(vector):
    return vector is not None and all(
        x is not None and math.isfinite(x) for x in vector
    )


def dot(a, b):
    return sum(x * y for x, y in zip(a, b))


def check_search(spark, rows, k, **options):
    vectors_df = documents(spark, rows, SCHEMA)
    vectors_df = vectors_df.withColumn("embedding", to_integers(F.col("embedding"), 64))
    result_df = top_k_search(
        vectors_df.filter("vec_id % 5 = 0"), vectors_df, k, **options
    )

    rows = [
        (i, [math.floor(64 * x) for x in v])
        for i, v in rows
        if i is not None and is_finite(v)
    ]
    rows, expected = [(i, v) for i, v in rows if dot(v, v) < 2**61], []
    for query_id, query_vector in (row for row in rows if row[0] % 5 == 0):
        top_matches = sorted(
            (-dot(query_vector, v), i) for i, v in rows if i != query_id
        )[:k]
        expected += [
            (query_id, rank, i, -neg_score)
            for rank, (neg_score, i) in enumerate(top_matches, 1)
        ]
    assert_rows(result_df, expected)


def check_groups(spark, rows, **options):
    result_df = find_embedding_duplicates(
        documents(spark, rows, SCHEMA), 0.95, **options
    )

    valid_vectors = [
        (index, v) for index, (_, v) in enumerate(rows) if is_finite(v) and any(v)
    ]
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(valid_vectors, 2)
        if dot(a, b) / (math.hypot(*a) * math.hypot(*b)) >= 0.95
    ]
    ids = [i for i, _ in rows]
    degrees = np.bincount(np.ravel(edges).astype(int), None, len(rows))
    expected = [
        (i, n, c, i == c)
        for i, n, c in zip(ids, degrees, reference_connected_components(ids, edges))
    ]
    assert_rows(result_df.select("vec_id", "n_links", "component_id", "kept"), expected)
    return result_df


def generate_clustered_vectors(seed, count, noise_std):
    """Generate random vectors around five centroids, with every third one a copy of the first."""
    rng = np.random.default_rng(seed)
    vectors = rng.normal(size=(5, 16))[rng.integers(0, 5, count)]
    vectors += rng.normal(0, noise_std, vectors.shape)
    vectors[::3] = vectors[0]
    return list(enumerate(vectors.tolist()))


@pytest.mark.parametrize("slices, tile_rows", [(2, 8192), (3, 40), (20, 7)])
def test_search_with_ties_and_edge_cases(spark, slices, tile_rows):
    check_search(
        spark,
        generate_clustered_vectors(1, 300, 1.0) + EDGE_CASE_VECTORS,
        4,
        slices=slices,
        tile_rows=tile_rows,
    )


def test_search_with_negative_scores_and_fewer_candidates_than_k(spark):
    rows = [(0, [1.0, 1.0]), *((i, [-1.0 - i, 0.1 * i]) for i in range(1, 5))]
    check_search(spark, rows, 2)
    check_search(spark, rows, 20)


def test_search_stays_exact_beyond_double_precision(spark):
    rows = [(i, [2.0**24, i / 64]) for i in range(12)] + [
        (15, [1e30, 1.0]),
        (16, [1e9, 1.0]),
    ]
    check_search(spark, rows, 3)


@pytest.mark.parametrize("large", [2895, 4095, 4097])
def test_search_stays_exact_near_single_precision_limit(spark, large):
    rows = [(i, [(large - i % 3) / 64, (i % 7 - 3) / 64]) for i in range(30)]
    check_search(spark, rows + EDGE_CASE_VECTORS, 12, tile_rows=10)


@pytest.mark.parametrize(
    "x, dtype", [(4095, "float32"), (4097, "float64"), (2**27 + 1, "int64")]
)
def test_scoring_uses_narrowest_exact_dtype(x, dtype):
    vectors = [[{"row": 0, "id": 7, "vector": [x]}]]
    key_columns = {"block": [0], "tile": [0], "slice": [0]}
    batch = pa.record_batch(key_columns | {"queries": vectors, "members": vectors})
    scores = next(top_k._score_lists([batch], skip_own_id=False))[4]
    assert (scores.dtype, scores.item()) == (dtype, x * x)


@pytest.mark.parametrize("width", [1, 5, 95, 96, 1003])
@pytest.mark.parametrize("distinct", [1, 4, 10**6])
def test_top_k_indices_select_highest_scores_with_ties(width, distinct):
    scores = np.random.default_rng(0).integers(-distinct, 0, (50, width))
    top_indices = top_k._top_k_indices(scores, 5)
    assert np.unique(top_indices).size == top_indices.size
    assert np.array_equal(np.sort(scores.take(top_indices)), np.sort(scores)[:, -5:])


def test_search_scores_slices_separately_and_finds_global_top_k(spark, monkeypatch):
    original_score_lists = top_k._score_lists

    def score_single_slice(batches, **options):
        for batch in batches:
            for row in batch.to_pylist():
                if any(
                    len(entry["vector"]) > 1
                    for entry in row["queries"] + row["members"]
                ):
                    raise ValueError("a list was given the dimensions of another")
            yield from original_score_lists([batch], **options)

    monkeypatch.setattr(top_k, "_score_lists", score_single_slice)
    rows = [
        (0, [1.0, 1.0]),
        (1, [9.0, -2.0]),
        (2, [3.0, 3.0]),
        (3, [-7.0, 9.0]),
        (4, [1.0, 1.0]),
    ]
    check_search(spark, rows, 2)


def test_derived_vectors_are_computed_once(spark, monkeypatch):
    plans = []
    original_store_numbered = top_k.store_numbered

    def capture_plan(df, label):
        plans.append(final_plan(df))
        return original_store_numbered(df, label)

    monkeypatch.setattr(top_k, "store_numbered", capture_plan)
    vector_col = to_integers(F.array(F.nullif("id", F.lit(0))), 64)
    vectors_df = spark.range(3).select(
        F.col("id").alias("vec_id"), vector_col.alias("embedding")
    )
    assert_rows(
        top_k_search(vectors_df, vectors_df, 2), [(1, 1, 2, 8192), (2, 1, 1, 8192)]
    )
    assert [plan.count("FLOOR(") for plan in plans] == [1, 1]


def test_search_includes_only_valid_vectors_within_norm_limit(spark):
    max_norm = math.isqrt(top_k.MAX_SQUARED_LENGTH)
    valid_vectors = [[max_norm, 1, 0], [2], [2], [], [-max_norm]]
    invalid_vectors = [
        [max_norm + 1],
        [2**30, -(2**30)],
        [2**61],
        [-(2**63)],
        [3, None],
        [None],
        None,
    ]
    schema = "vec_id BIGINT, embedding ARRAY<BIGINT>"
    candidates_df = documents(
        spark, [*enumerate(valid_vectors + invalid_vectors), (None, [5])], schema
    )
    result_df = top_k_search(documents(spark, [(99, [1])], schema), candidates_df, 20)
    assert_rows(
        result_df.select("vec_id", "score"),
        list(enumerate([max_norm, 2, 2, 0, -max_norm])),
    )


def test_search_rejects_floating_point_embeddings(spark):
    vectors_df = documents(spark, [], SCHEMA)
    with pytest.raises(ConfigError):
        top_k_search(vectors_df, vectors_df, 1)


def test_candidate_pairs_have_no_false_negatives_and_few_false_positives():
    vectors = np.array(
        [vector for _, vector in generate_clustered_vectors(2, 900, 0.22)]
    )[1::3]
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    cosines = np.triu(unit_vectors @ unit_vectors.T, 1)
    candidate_mask = np.zeros((300, 300), bool)
    for row, candidate_indices in find_candidate_pairs(quantise(vectors), None, 0.95):
        candidate_mask[row, candidate_indices] = True
    assert candidate_mask[cosines >= 0.95].all()
    assert 0.93 < cosines[candidate_mask].min() < 0.95


@pytest.mark.parametrize("tile_rows", [30, 8192])
def test_duplicate_grouping_handles_threshold_boundary_and_edge_cases(spark, tile_rows):
    threshold_rows = [(2000, [0.0, 0.0, 1.0]), (2001, [1.0, 2.0, 19.0, 3.0, 5.0])]
    extreme_norm_rows = [(2002, [1e200, -0.5e200]), (2003, [1e-200, -0.5e-200])]
    rows = (
        generate_clustered_vectors(3, 300, 0.3)
        + EDGE_CASE_VECTORS
        + threshold_rows
        + extreme_norm_rows
    )
    assert_extra_columns_preserved(check_groups(spark, rows, tile_rows=tile_rows))


def test_handles_empty_input(spark):
    check_search(spark, [], 3)
    check_groups(spark, [])
