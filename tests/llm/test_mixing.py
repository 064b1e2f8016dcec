import math
import random
from collections import Counter

import pytest

from tablewright.llm.mixing import mix_sources, plan_mix
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    documents,
    make_edge_case_documents,
    split_into_words,
)
from tests.support import assert_rows, final_plan

SCHEMA = "doc_id BIGINT, text STRING, source STRING"
WEIGHTS = {
    "hot": 3,
    "a": 1,
    "b": 2,
    "small": 5,
    None: 1,
    "odd": 1,
    "absent": 9,
    "banned": 0,
}


def compute_expected_targets(sizes, share, max_repeats):
    """Allocate the budget by weight, redistributing the excess until no source exceeds its cap."""
    capped_targets, budget = {}, share * sum(sizes.values())
    while True:
        uncapped_weights = {
            s: WEIGHTS.get(s, 0) for s in sizes if s not in capped_targets
        }
        scale = (budget - sum(capped_targets.values())) / (
            sum(uncapped_weights.values()) or 1
        )
        over_cap = [
            s
            for s, weight in uncapped_weights.items()
            if weight * scale > max_repeats * sizes[s]
        ]
        if not over_cap:
            return capped_targets | {
                s: weight * scale for s, weight in uncapped_weights.items()
            }
        capped_targets |= {s: max_repeats * sizes[s] for s in over_cap}


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    sources = (
        ["hot"] * 900 + ["a", "b", None] * 300 + ["small", "banned", "unweighted"] * 5
    )
    rows = [
        (1000 + i, "w " * rng.randint(1, 200), source)
        for i, source in enumerate(sources)
    ]
    return (
        rows
        + [(*row, "odd") for row in make_edge_case_documents()]
        + [(1, "", "wordless")]
    )


@pytest.mark.parametrize("share, max_repeats", [(0.4, 1), (1.5, 2), (9, 2.5)])
def test_sampled_source_sizes_are_within_half_a_document_of_target(
    spark, rows, share, max_repeats
):
    docs_df = documents(spark, rows, SCHEMA)
    plan_rows = plan_mix(docs_df, WEIGHTS, share, max_repeats, fan_in=10).collect()
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(split_into_words(text))
    assert_rows([(row.doc_id, row.text, row.source) for row in plan_rows], rows)
    assert all(row.size == len(split_into_words(row.text)) for row in plan_rows)
    for source, target in compute_expected_targets(sizes, share, max_repeats).items():
        source_rows, rate = [
            row for row in plan_rows if row.source == source
        ], target / (sizes[source] or 1)
        assert all(
            (r.source_size, r.target) == pytest.approx((sizes[source], target))
            for r in source_rows
        )
        assert (
            abs(sum(r.size * r.copies for r in source_rows) - target)
            <= max(r.size for r in source_rows) / 2
        )
        assert {r.copies for r in source_rows if r.size} <= {
            math.floor(rate),
            math.ceil(rate),
        }
        assert not any(r.copies for r in source_rows if not r.size)


def test_sampling_rate_is_independent_of_document_length(spark):
    rows = [(i, "w " * (1, 10, 100)[i % 3], "a") for i in range(6000)]
    plan_df = plan_mix(documents(spark, rows, SCHEMA), WEIGHTS, share=0.3)
    rate_by_size = dict(plan_df.groupBy("size").avg("copies").collect())
    assert rate_by_size == pytest.approx({1: 0.3, 10: 0.3, 100: 0.3}, abs=0.035)
    assert not any(
        name in final_plan(plan_df) for name in ("Python", "Arrow", "Pandas")
    )


def test_mix_replicates_planned_rows_regardless_of_order_and_partitioning(spark, rows):
    plan_df = plan_mix(documents(spark, rows, SCHEMA), WEIGHTS, 1.5)
    docs_df = documents(spark, rows[::-1], SCHEMA, partitions=5).selectExpr(
        "*", "-1 AS copies"
    )
    mixed_df = mix_sources(docs_df, WEIGHTS, 1.5)
    expected = [
        (row.doc_id, row.text, -1)
        for row in plan_df.collect()
        for _ in range(row.copies)
    ]
    assert mixed_df.columns == docs_df.columns
    assert_rows(mixed_df.select("doc_id", "text", "copies"), expected)
    assert_extra_columns_preserved(plan_df)


def test_handles_empty_input(spark):
    assert plan_mix(documents(spark, [], SCHEMA), WEIGHTS).count() == 0
