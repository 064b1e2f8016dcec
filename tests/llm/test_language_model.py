import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tablewright.llm.language_model import fit_language_model
from tests.llm.corpora import (
    documents,
    make_edge_case_documents,
    generate_text,
    split_into_words,
)
from tests.support import final_plan

END, START = ("end",), ("start",)


class ReferenceTrigramModel:
    """In-memory reference implementation of the interpolated trigram model."""

    def __init__(self, texts):
        self.ngrams = Counter(
            g[-n:] for text in texts for g in trigrams(text) for n in (1, 2, 3)
        )
        self.contexts = Counter()
        for ngram, count in self.ngrams.items():
            self.contexts[ngram[:-1]] += count
        self.choices = sum(len(ngram) == 1 for ngram in self.ngrams) + 1

    def probability(self, trigram, weights):
        probability = 1 / self.choices
        for n in (1, 2, 3):
            if context_count := self.contexts[trigram[-n:-1]]:
                weight = weights[n - 1][context_count.bit_length()]
                probability += weight * (
                    self.ngrams[trigram[-n:]] / context_count - probability
                )
        return probability

    def score(self, text, weights):
        return sum(
            math.log10(self.probability(trigram, weights)) for trigram in trigrams(text)
        )


def trigrams(text):
    tokens = [START, START, *split_into_words(text), END]
    return list(zip(tokens, tokens[1:], tokens[2:]))


def generate_markov_texts(count):
    """Yield texts from a noisy second-order Markov chain. One word is about a third of tokens."""
    rng = random.Random(0)
    for _ in range(count):
        words = [rng.randrange(30), rng.randrange(30)]
        for _ in range(rng.randrange(60)):
            next_word = (7 * words[-1] + words[-2] + 1) % 30
            words.append(rng.choices([next_word, 0, rng.randrange(3000)], [6, 3, 1])[0])
        yield " ".join(f"W{word}" for word in words)


@pytest.fixture(scope="module")
def rows():
    return [*enumerate(generate_markov_texts(400)), *make_edge_case_documents()]


@pytest.fixture(scope="module")
def model(spark, rows):
    is_train = F.col("doc_id") % 5 != 0
    is_deleted = F.col("doc_id") % 5 == 1
    docs = documents(spark, rows)
    return fit_language_model(docs, is_train, deleted=is_deleted, block_bytes=30_000)


def is_training_doc(doc_id):
    return doc_id is not None and doc_id % 5 != 0


def test_scores_match_reference_model(model, rows):
    reference = ReferenceTrigramModel(
        [text for doc_id, text in rows if is_training_doc(doc_id)]
    )
    expected = []
    total = reference.contexts[()]
    for doc_id, text in rows:
        counts = [reference.ngrams[trigram[-1:]] for trigram in trigrams(text)]
        base_score = sum(
            math.log10((c + 0.5) / (total + 0.5 * reference.choices)) for c in counts
        )
        stats = (
            doc_id,
            not is_training_doc(doc_id),
            len(counts),
            sum(map(bool, counts)),
            total,
        )
        expected.append((*stats, base_score, reference.score(text, model.weights)))

    def sort_scores(scores):
        return sorted(map(tuple, scores), key=lambda row: (str(row[0]), row[-1]))

    assert sort_scores(model.scores().collect()) == list(
        map(pytest.approx, sort_scores(expected))
    )


def test_learned_weights_improve_likelihood_of_deleted_split(model, rows):
    markov_docs = rows[:400]
    reference = ReferenceTrigramModel(
        [text for doc_id, text in markov_docs if doc_id % 5 > 1]
    )

    def log_likelihood(weights):
        return sum(
            reference.score(text, weights)
            for doc_id, text in markov_docs
            if doc_id % 5 == 1
        )

    alternative_weights = [
        model.weights**2,
        model.weights**0.5,
        np.full_like(model.weights, 0.5),
    ]
    assert log_likelihood(model.weights) > max(map(log_likelihood, alternative_weights))
    assert model.weights[2, 1] < model.weights[2, 6]


def test_outperforms_unigram_baseline_on_held_out_documents(model):
    held_out_df = model.scores().filter("held_out AND doc_id BETWEEN 0 AND 399")
    score, base_score = held_out_df.agg(F.sum("score"), F.sum("base_score")).first()
    assert score > 0.9 * base_score


def test_joins_blocks_to_counts_without_shuffle_or_broadcast(model):
    assert "Exchange" not in final_plan(model.scores())


def test_retained_counts_are_sent_only_for_deleted_split(spark):
    texts = [(1, "a b c a"), (2, "a d"), (2, None), (3, "b " * 300), (None, "a b e")]
    docs = documents(spark, texts, partitions=1)
    doc_id = F.col("doc_id")
    corpus = fit_language_model(docs, doc_id > 0, order=1, deleted=doc_id == 2).corpus
    sizes = corpus.answers.agg(
        F.sum(F.length("pooled")), F.sum(F.length("retained"))
    ).first()
    assert tuple(sizes) == (6, 3)

    counts_df = corpus.map_blocks(
        lambda _, c: pa.table({"n": next(c)}), "n BIGINT", deleted=True
    )
    assert sorted(row.n for row in counts_df.collect()) == [0, 2, 2, 2]


def test_block_local_ngrams_are_not_shuffled(spark):
    # Synthetic texts, one per block, that share every unigram but no bigrams.
    texts = [(1, "a b c a b c"), (2, "c b a")]
    docs = documents(spark, texts)
    model = fit_language_model(docs, F.lit(True), deleted=F.lit(False), block_bytes=100)
    sizes_df = model.corpus.answers.groupBy("order").agg(F.sum(F.length("pooled")))
    assert dict(sizes_df.collect()) == {1: 8, 2: 9}

    reference = ReferenceTrigramModel([text for _, text in texts])
    expected = {doc_id: reference.score(text, model.weights) for doc_id, text in texts}
    assert dict(model.scores().select("doc_id", "score").collect()) == pytest.approx(
        expected
    )


def test_weights_and_scores_are_independent_of_block_size(spark):
    duplicates = [
        (doc_id, generate_text("copy", 12)) for doc_id in (100, 101, 102, 102)
    ]
    held_out = [(doc_id, generate_text("held out", 12)) for doc_id in (105, 110)]
    rows = [
        *enumerate(generate_markov_texts(40)),
        *duplicates,
        *held_out,
        *make_edge_case_documents()[:-1],
    ]
    is_train = F.col("doc_id") % 5 != 0
    is_deleted = F.col("doc_id") % 5 == 1
    docs = documents(spark, rows, partitions=1)
    single_block, multi_block = (
        fit_language_model(
            docs, is_train, deleted=is_deleted, max_iterations=1, block_bytes=size
        )
        for size in (1 << 20, 200)
    )
    assert multi_block.weights == pytest.approx(single_block.weights)

    reference = ReferenceTrigramModel(
        [text for doc_id, text in rows if is_training_doc(doc_id)]
    )
    expected = sorted(reference.score(text, single_block.weights) for _, text in rows)
    for model in (single_block, multi_block):
        assert sorted(row.score for row in model.scores().collect()) == pytest.approx(
            expected
        )


def test_handles_empty_training_set_and_empty_corpus(spark):
    untrained = fit_language_model(
        documents(spark, [(1, "a b")]), F.lit(False), order=2
    )
    assert list(map(tuple, untrained.scores().collect())) == [
        (1, True, 3, 0, 0, 0.0, 0.0)
    ]
    assert (
        fit_language_model(documents(spark, []), F.lit(True), order=1).scores().count()
        == 0
    )
