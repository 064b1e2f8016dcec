import random
from itertools import combinations

import numpy as np
import pytest

from tablewright.llm import hyperminhash
from tablewright.llm.components import connected_components
from tablewright.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    documents,
    make_edge_case_documents,
    generate_text,
    reference_connected_components,
    split_into_words,
)
from tests.support import assert_rows


def brute_force(rows, threshold_pct):
    doc_ids = [doc_id for doc_id, _ in rows]
    shingle_sets = []
    for words in (split_into_words(text) for _, text in rows):
        shingle_sets.append(
            {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)) if words}
        )
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if (overlap := len(a & b))
        and 100 * overlap >= threshold_pct * (len(a) + len(b) - overlap)
    ]
    roots = reference_connected_components(doc_ids, edges)
    return [
        (doc_id, len(shingles), root, doc_id == root)
        for doc_id, shingles, root in zip(doc_ids, shingle_sets, roots)
    ]


def check(spark, rows, threshold_pct=85, **options):
    result_df = find_near_duplicates(
        documents(spark, rows), threshold_pct / 100, **options
    )
    actual_df = result_df.select("doc_id", "n_shingles", "component_id", "kept")
    assert_rows(actual_df, brute_force(rows, threshold_pct))
    return result_df


def edited(text, n_edits, rng):
    words = text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = rng.choice(["x", "y", "z"])
    return " ".join(words)


def sketch_pairs(n_pairs, n_unique, n_shared):
    """Sketch pairs of random sets, each with ``n_unique`` unique and ``n_shared`` shared items."""
    hashes = np.random.default_rng(n_unique).integers(
        0, 2**64, (n_pairs, 2 * n_unique + n_shared), np.uint64
    )
    size = n_unique + n_shared
    offsets = np.arange(n_pairs + 1) * size
    return [
        hyperminhash.sketch(h.ravel(), offsets)
        for h in (hashes[:, :size], hashes[:, n_unique:])
    ]


def test_expected_collisions_match_observed_count_for_disjoint_sets():
    left, right = sketch_pairs(4000, 600, 0)
    collisions = np.count_nonzero((left == right) & (left != hyperminhash.EMPTY))
    expected = 4000 * hyperminhash.expected_collisions(600, np.array([600]))[0]
    assert collisions == pytest.approx(expected, rel=0.25)


@pytest.mark.parametrize("own, common", [(1, 12), (9, 102), (150, 1700)])
def test_pairs_near_threshold_share_lsh_band_and_have_unbiased_jaccard_estimates(
    own, common
):
    left, right = sketch_pairs(1000, own, common)
    band_width = hyperminhash.choose_band_width(0.85, 1e-6)
    size = np.array([own + common])
    band_matches = hyperminhash.band_keys(left, band_width) == hyperminhash.band_keys(
        right, band_width
    )
    estimates = [
        hyperminhash.estimate_jaccard(a, size[0], b[None], size)
        for a, b in zip(left, right)
    ]
    assert band_matches.any(axis=1).all()
    assert np.mean(estimates) == pytest.approx(common / (common + 2 * own), abs=0.005)


def test_handles_threshold_boundary_transitive_matches_and_edge_cases(spark):
    words = generate_text("base", 204).split()
    rows = [
        (1, " ".join(words[:104])),
        (2, "\n".join(words[:89]).replace("a", "A")),
        (3, " ".join(words[:77])),
        (4, " ".join(words[100:])),
        (5, " ".join(words[100:188])),
        (6, "one two"),
        (7, " ONE\ttwo "),
        (8, "two one"),
        (9, "É b"),
        (10, "é b"),
        (11, "a a a a a"),
        (12, "a " * 50),
        (13, "a a a a"),
        (14, generate_text("no id", 30)),
        (15, generate_text("long", 55_000)),
        *make_edge_case_documents(),
    ]
    assert_extra_columns_preserved(check(spark, rows))


@pytest.mark.parametrize("block_docs", [6, 512])
def test_handles_large_cluster_with_similarities_around_threshold(spark, block_docs):
    rng = random.Random(1)
    base_text = generate_text("crowd", 150)
    texts = [base_text] * 40 + [
        edited(base_text, rng.randint(1, 5), rng) for _ in range(160)
    ]
    texts += [edited(text, 1, rng) for text in texts[-60:]] + [
        generate_text(i, 40) for i in range(50)
    ]
    rng.shuffle(texts)
    check(spark, list(enumerate(texts)), block_docs=block_docs)


def test_deduplication_keeps_one_row_per_component(spark):
    a = generate_text("a", 50)
    b = generate_text("b", 50)
    rows = [(3, a), (2, a + " x"), (2, a + " x"), (None, a), (None, b), (None, b)]
    rows += [(5, ""), (6, None)]
    deduped_df = drop_near_duplicates(documents(spark, rows))
    assert_rows(
        deduped_df.select("doc_id", "text"),
        [(2, a + " x"), (None, b), (5, ""), (6, None)],
    )
    assert_extra_columns_preserved(deduped_df)


def test_handles_empty_input(spark):
    check(spark, [])


def test_finds_connected_components_across_multiple_tasks(frame):
    rng, nodes = random.Random(2), list(range(400))
    path = rng.sample(nodes[:150], 150)
    edges = [*zip(path, path[1:]), *((299, leaf) for leaf in nodes[150:299]), (7, 7)]
    edges += [(rng.randrange(300, 400), rng.randrange(300, 400)) for _ in range(50)]
    components_df = connected_components(
        frame("a BIGINT, b BIGINT", *edges), links_per_task=100
    )
    assert_rows(
        components_df,
        [
            (n, c)
            for n, c in enumerate(reference_connected_components(nodes, edges))
            if n != c
        ],
    )
