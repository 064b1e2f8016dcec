"""Tests that compare query results on the sample corpus with SQL or pure-Python references."""

import zlib
from hashlib import sha256
from pathlib import Path
from string import ascii_lowercase

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

from tablewright.llm import queries
from tablewright.shop.jobs import read_reference_sql
from tests.llm.corpora import split_into_words
from tests.llm.test_repeats import brute_force, brute_force_by_words
from tests.support import assert_rows


def checksum(token_ids):
    return zlib.crc32(np.array(token_ids, "<u4").tobytes())


@pytest.fixture(scope="module")
def texts(corpus_dir):
    rows = (
        pq.read_table(Path(corpus_dir, "documents.parquet"))
        .sort_by("doc_id")
        .to_pylist()
    )
    return {row["doc_id"]: row["text"] or "" for row in rows}


@pytest.mark.parametrize(
    "query",
    [queries.nearest_vectors, queries.embedding_groups, queries.near_duplicate_groups],
)
def test_query_matches_reference_sql(spark, corpus_dir, query):
    result_df = query(spark, corpus_dir)
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{corpus_dir}/{name}.parquet'"
            )
        expected = connection.sql(read_reference_sql(query))
        assert result_df.columns == expected.columns
        assert_rows(result_df, expected.fetchall())


def test_token_checksums_match_tokenizer_output(spark, corpus_dir, texts, encode):
    token_ids = {doc_id: encode(text) for doc_id, text in texts.items()}
    offsets = np.cumsum([0, *(len(ids) + 1 for ids in token_ids.values())])
    expected = [
        (i, offset, len(token_ids[i]) + 1, checksum([*token_ids[i], 0]))
        for i, offset in zip(token_ids, offsets)
    ]
    assert_rows(queries.token_file_index(spark, corpus_dir), expected)

    pieces = queries.packed_pieces(spark, corpus_dir).collect()
    for doc_id, start, length, ids_crc32, *_ in pieces:
        assert ids_crc32 == checksum([*token_ids[doc_id], 1][start : start + length])
    assert sum(piece.length for piece in pieces) == offsets[-1]
    assert offsets[-1] > 0.99 * 2048 * len({piece.sequence_id for piece in pieces})


def test_repeated_passages_reports_sizes_and_remaining_text_checksums(spark, test_data):
    data_dir = str(test_data / "sf0.001")
    rows = (
        queries.read_table(spark, data_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    reference_results = zip(brute_force(rows, 400), brute_force_by_words(rows, 51))
    expected = [
        (
            *id_and_sizes,
            len(spans),
            sha256(kept_by_bytes).hexdigest(),
            n_removed_by_words,
            sha256(kept_by_words).hexdigest(),
        )
        for (*id_and_sizes, spans, kept_by_bytes), (
            n_removed_by_words,
            _,
            kept_by_words,
        ) in reference_results
    ]
    assert_rows(queries.repeated_passages(spark, data_dir), expected)


def test_reports_repeats_over_50_words_even_below_byte_threshold(
    spark, frame, tmp_path
):
    over_50 = " ".join((ascii_lowercase * 2)[:51])
    exactly_50 = " ".join(map(str, range(50)))
    rows = [
        (1, f"< {over_50} >"),
        (2, over_50),
        (3, f"( {exactly_50} )"),
        (4, exactly_50),
        (5, None),
    ]
    frame("doc_id BIGINT, text STRING", *rows).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    result_df = queries.repeated_passages(spark, str(tmp_path))
    expected = [
        (1, 101, "<  >"),
        (2, 101, ""),
        (3, 0, rows[2][1]),
        (4, 0, exactly_50),
        (5, 0, ""),
    ]
    assert_rows(
        result_df.select(
            "doc_id", "n_removed", "n_removed_by_words", "kept_by_words_sha256"
        ),
        [
            (i, 0, n_removed, sha256(remaining.encode()).hexdigest())
            for i, n_removed, remaining in expected
        ],
    )


def test_language_model_outperforms_baseline_on_held_out_fold(spark, corpus_dir, texts):
    scores = queries.language_scores(spark, corpus_dir).collect()
    expected = [
        (
            doc_id,
            zlib.crc32(str(doc_id).encode()) % 5 == 1,
            len(split_into_words(text)) + 1,
        )
        for doc_id, text in texts.items()
    ]
    assert_rows([row[:3] for row in scores], expected)
    assert sum(row.score - row.base_score for row in scores if row.held_out) > 0


def test_source_weights_cycle_in_code_point_order_with_nulls_last(frame):
    docs_df = frame(
        "source STRING", *((name,) for name in ["b", None, "é", "a", "Z", "a"])
    )
    assert_rows(
        queries.assign_source_weights(docs_df),
        [("Z", 3), ("a", 1), ("b", 2), ("é", 3), (None, 1)],
    )


def test_licensed_documents_match_those_with_license_notice(spark, corpus_dir, texts):
    licensed_df = queries.document_licenses(spark, corpus_dir).filter(
        "license IS NOT NULL"
    )
    expected = [
        (i,)
        for i, text in texts.items()
        if "icense" in text or "rights reserved" in text
    ]
    assert_rows(licensed_df.select("doc_id"), expected)


@pytest.mark.parametrize("corpus, least_f1", [("sf0.01", 0.8), ("sf0.1", 0.95)])
def test_toxicity_model_exceeds_minimum_f1_on_held_out_documents(
    spark, test_data, corpus, least_f1
):
    data_dir = str(test_data / corpus)
    scores_df = queries.toxicity_scores(spark, data_dir).filter("held_out")
    labeled_df = scores_df.join(queries.read_table(spark, data_dir, "labels"), "doc_id")
    true_positives, f1_denominator = labeled_df.selectExpr(
        "sum(toxic * predicted)", "sum(toxic + predicted)"
    ).first()
    assert 2 * true_positives / f1_denominator > least_f1
