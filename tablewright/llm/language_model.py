"""Score texts with an n-gram model smoothed by deleted interpolation (Jelinek and Mercer, 1980).

Each order interpolates its maximum-likelihood estimate with the next lower order's probability,
down to a uniform distribution over the vocabulary plus one unknown token. The interpolation weights
depend on the context count, bucketed by powers of two. They are fitted by expectation-maximisation
(EM) on the "deleted" split: training documents excluded from the counts during fitting. Scoring
then uses the counts from all training documents.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.errors import ConfigError
from tablewright.llm.arrays import row_sums
from tablewright.llm.frames import cast_id, materialize, normalize_text
from tablewright.llm.ngram_counts import (
    DELETED,
    RETAINED,
    UNCOUNTED,
    TokenBlock,
    CountedCorpus,
    count_ngrams,
)

# Bucket 0 holds unseen contexts; bucket b holds contexts with counts in [2 ** (b - 1), 2 ** b).
_BUCKETS = 65


@dataclass(frozen=True)
class LanguageModel:
    """A corpus with its n-gram counts and the interpolation weights per order and bucket."""

    corpus: CountedCorpus
    weights: np.ndarray

    def scores(self) -> DataFrame:
        """Score the corpus, returning one row per document.

        - ``doc_id``: the document ID.
        - ``held_out``: whether the document was excluded from training.
        - ``n_tokens``: the number of tokens in the document.
        - ``n_known``: how many of those tokens occur in the training data.
        - ``train_tokens``: the total number of training tokens.
        - ``base_score``: log10 probability under a unigram model with add-0.5 smoothing.
        - ``score``: log10 probability under the interpolated model.
        """
        score_block = partial(
            _score_block,
            weights=self.weights,
            n_docs=sum(self.corpus.docs),
            n_tokens=sum(self.corpus.tokens),
            choices=self.corpus.vocabulary_size + 1,
        )
        return self.corpus.map_blocks(
            score_block,
            "doc_id BIGINT, held_out BOOLEAN, n_tokens BIGINT, n_known BIGINT, "
            "train_tokens BIGINT, base_score DOUBLE, score DOUBLE",
        )


def fit_language_model(
    docs: DataFrame,
    train: Column,
    order: int = 3,
    *,
    deleted: Column | None = None,
    max_iterations: int = 20,
    tolerance: float = 1e-3,
    block_bytes: int = 6 << 20,
    id: str = "doc_id",
    text: str = "text",
) -> LanguageModel:
    """Fit a model on the documents where ``train`` is true. The model scores all of ``docs``.

    Each text is tokenized into words, with ASCII letters lowercased, plus an end token. ``deleted``
    selects the training documents used to fit the weights and defaults to a 10% hash sample. EM
    stops when an iteration improves the per-token log likelihood by less than ``tolerance``.

    Null or empty text yields only the end token, and a null ``train`` is treated as false. Rows
    with null or duplicate IDs are counted and scored normally. If the deleted split is empty, all
    weights for seen contexts are 0.5. If there are no training documents, every score is 0.
    """
    if min(order, block_bytes) < 1:
        raise ConfigError("order and block_bytes must be positive")
    if deleted is None:
        deleted = F.pmod(F.xxhash64(cast_id(id), normalize_text(text)), F.lit(10)) == 0
    role = F.when(train, F.when(deleted, DELETED).otherwise(RETAINED)).otherwise(
        UNCOUNTED
    )
    rows = docs.select(
        cast_id(id).alias("id"), role.alias("role"), normalize_text(text).alias("text")
    )
    corpus = count_ngrams(rows, order, block_bytes)

    fields = (f"bucket_{n} INT, estimate_{n} FLOAT" for n in range(order))
    events = corpus.map_blocks(
        partial(
            _count_held_out_events,
            n_docs=corpus.docs[RETAINED],
            n_tokens=corpus.tokens[RETAINED],
        ),
        ", ".join([*fields, "count_all BIGINT"]),
        deleted=True,
    )
    events = materialize(events, "deleted_events")
    weights = np.full((order, _BUCKETS), 0.5)
    log_likelihood = -np.inf
    weights[:, 0] = 0
    for _ in range(max_iterations if corpus.tokens[DELETED] else 0):
        prev_log_likelihood = log_likelihood
        weights, log_likelihood = _run_em_step(
            events, weights, corpus.vocabulary_size + 1
        )
        if log_likelihood - prev_log_likelihood < tolerance * corpus.tokens[DELETED]:
            break
    return LanguageModel(corpus, weights)


def _run_em_step(
    events: DataFrame, weights: np.ndarray, choices: int
) -> tuple[np.ndarray, float]:
    """Run one EM step and return the updated weights and the log likelihood before the update.

    Each token is either generated by the highest order or falls back to a lower one. A bucket's new
    weight is the expected token count at its order divided by that at its order and below.
    """
    orders = range(len(weights))
    events = events.withColumns(
        {f"weight_{n}": F.lit(weights[n])[F.col(f"bucket_{n}")] for n in orders}
    )
    terms, backoff_weight = [], F.lit(1.0)
    for n in reversed(orders):
        terms.insert(0, backoff_weight * F.col(f"weight_{n}") * F.col(f"estimate_{n}"))
        backoff_weight *= 1 - F.col(f"weight_{n}")
    terms.insert(0, backoff_weight / choices)
    count = F.col("count_all")
    probability = F.col("probability")
    stats = np.array(
        events.withColumn("probability", sum(terms))
        .groupBy(*(f"bucket_{n}" for n in orders))
        .agg(
            *(F.sum(count * t / probability) for t in terms),
            F.sum(count * F.log(probability)),
        )
        .collect()
    )
    buckets = stats[:, orders].astype(int)
    expected = stats[:, len(orders) : -1]
    cumulative = expected.cumsum(axis=1)
    new_weights = weights.copy()
    for n in orders:
        counts, totals = (
            np.bincount(buckets[:, n], x[:, n + 1]) for x in (expected, cumulative)
        )
        if len(seen_buckets := np.flatnonzero(totals[1:]) + 1):
            # Add-0.5 smoothing avoids weights of 0 or 1. Empty buckets are interpolated.
            seen_weights = (counts[seen_buckets] + 0.5) / (totals[seen_buckets] + 1)
            new_weights[n, 1:] = np.interp(
                np.arange(1, _BUCKETS), seen_buckets, seen_weights
            )
    return new_weights, stats[:, -1].sum()


def _iter_ngram_estimates(
    block: TokenBlock, counts: Iterable[np.ndarray], n_docs: int, n_tokens: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each token's n-gram count, context bucket and maximum-likelihood estimate per order.

    A token's context is the (n-1)-gram ending at the previous token.
    """
    context_counts = np.full(len(block.tokens), float(n_tokens))
    for count in counts:
        yield count, np.frexp(context_counts)[1], count / np.maximum(context_counts, 1)
        context_counts[1:] = count[:-1]
        context_counts[block.offsets[:-1]] = n_docs


def _count_held_out_events(
    block: TokenBlock, counts: Iterator[np.ndarray], n_docs: int, n_tokens: int
) -> pa.Table:
    """Count each combination of buckets and estimates in the deleted split."""
    columns = {}
    for n, (_, bucket, estimate) in enumerate(
        _iter_ngram_estimates(block, counts, n_docs, n_tokens)
    ):
        columns[f"bucket_{n}"] = bucket
        columns[f"estimate_{n}"] = estimate.astype(np.float32)
    events = pa.table(columns).group_by(list(columns), use_threads=False)
    return events.aggregate([([], "count_all")])


def _score_block(
    block: TokenBlock,
    counts: Iterator[np.ndarray],
    weights: np.ndarray,
    n_docs: int,
    n_tokens: int,
    choices: int,
) -> pa.Table:
    columns = {"doc_id": block.doc_ids, "held_out": block.roles == UNCOUNTED}
    columns["n_tokens"] = np.diff(block.offsets)
    probability = np.full(len(block.tokens), 1 / choices)
    for n, (count, bucket, estimate) in enumerate(
        _iter_ngram_estimates(block, counts, n_docs, n_tokens)
    ):
        probability += weights[n][bucket] * (estimate - probability)
        if n == 0:
            unigram_log_probs = np.log10((count + 0.5) / (n_tokens + 0.5 * choices))
            columns["n_known"] = row_sums(count > 0, block.offsets, np.int64)
            columns["train_tokens"] = np.full(len(block.roles), n_tokens)
            columns["base_score"] = row_sums(unigram_log_probs, block.offsets)
    return pa.table(
        {**columns, "score": row_sums(np.log10(probability), block.offsets)}
    )
