import random

import pytest

from tablewright.llm.toxicity import drop_toxic, fit_toxicity_model, score_toxicity
from tablewright.session import create_report_df
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    documents,
    make_edge_case_documents,
    generate_text,
)

# Synthetic placeholders for toxic words.
INSULTS = ["zorblewick", "Quaghdump", "fjyxpobb"]


def sample_text(number, insults=INSULTS):
    """Generate text seeded by ``number``. Multiples of 5 get about one insult per 30 words."""
    rng = random.Random(number)
    words = generate_text(number, rng.randint(10, 200)).split()
    if number % 5 == 0:
        words += rng.choices(insults, k=len(words) // 30 + 1)
    return " ".join(words)


def labels(spark, rows):
    return create_report_df(spark, rows, "doc_id BIGINT, toxic INT")


def scores(spark, model, texts):
    scored_df = score_toxicity(documents(spark, list(enumerate(texts))), model)
    return [row.toxicity for row in scored_df.orderBy("doc_id").collect()]


@pytest.fixture(scope="module")
def model(spark):
    docs_df = documents(
        spark, [(i, sample_text(i)) for i in range(500)] + make_edge_case_documents()
    )
    train_labels = [(i, int(i % 5 == 0)) for i in range(400)]
    edge_case_labels = [
        (0, 0),
        (None, 1),
        (1, None),
        (900, 0),
        (901, 0),
        (903, 0),
        (905, 0),
        (7777, 1),
    ]
    return fit_toxicity_model(
        docs_df, labels(spark, train_labels + edge_case_labels), sample_bytes=300_000
    )


def test_classifies_unseen_documents(spark, model):
    toxicity_scores = scores(spark, model, map(sample_text, range(1000, 1500)))
    assert (
        sum((score >= 0.3) != (i % 5 == 0) for i, score in enumerate(toxicity_scores))
        <= 2
    )


def test_detects_unseen_misspellings_via_shared_subwords(spark, model):
    misspellings = ["ZORBLEWIICK", "quaghdumps!", "ffjyxpobb"]
    texts = [f"{generate_text(word, 15)} {word}" for word in misspellings]
    assert min(scores(spark, model, texts)) > 0.5


def test_detects_toxicity_at_end_of_long_text(spark, model):
    clean_text = generate_text("harmless", 50_000)
    clean_score, toxic_score = scores(
        spark, model, [clean_text, clean_text + " zorblewick" * 2000]
    )
    assert clean_score < 0.3 < toxic_score


def test_toxic_near_duplicates_do_not_bias_model_against_clean_words(spark):
    clean_text = generate_text("copied", 150)
    near_duplicates = [
        (i, f"{clean_text} {' '.join(INSULTS * 2)} {i}") for i in range(1000, 1400)
    ]
    docs_df = documents(
        spark, [(i, sample_text(i)) for i in range(300)] + near_duplicates
    )
    train_labels = [(i, int(i % 5 == 0)) for i in range(300)] + [
        (i, 1) for i, _ in near_duplicates
    ]
    model = fit_toxicity_model(docs_df, labels(spark, train_labels))
    clean_score, toxic_score = scores(spark, model, [clean_text, near_duplicates[0][1]])
    assert clean_score < 0.3 < toxic_score


def test_single_toxic_subword_does_not_flag_short_text(spark, model):
    assert max(scores(spark, model, ["wick", "a dump", "quag"])) < 0.3


def test_drops_toxic_rows_and_keeps_edge_cases(spark, model):
    docs_df = documents(spark, [(5, sample_text(5)), *make_edge_case_documents()])
    filtered_df = drop_toxic(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert filtered_df.count() == len(make_edge_case_documents())
    assert_extra_columns_preserved(filtered_df)


@pytest.mark.parametrize(
    "known, toxic", [([], False), ([(1, 0)], False), ([(1, 1)], True)]
)
def test_handles_single_class_or_empty_labels(spark, known, toxic):
    model = fit_toxicity_model(
        documents(spark, [(1, "some words")]), labels(spark, known)
    )
    assert [score >= 0.3 for score in scores(spark, model, ["some", None])] == [
        toxic,
        toxic,
    ]
    assert scores(spark, model, []) == []
