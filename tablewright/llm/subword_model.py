"""A fastText-style bag-of-subwords text classifier (Joulin et al., 2017; Bojanowski et al., 2017).

A word is represented by its character n-grams and the whole word, each hashed to a row of an
embedding table. A text's mean embedding feeds a linear softmax layer, and the two are trained
jointly. An unseen misspelling still shares most of its subwords with the correctly spelled word.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from tablewright.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    row_sums,
    splitmix64,
)
from tablewright.llm.words import TokenizedTexts

_WORDS_PER_CHUNK = 20_000


@dataclass(frozen=True)
class SubwordSettings:
    """Model and training hyperparameters.

    A label depends on only a few words, and the rest of the text is noise. A subword therefore gets
    an embedding only if it occurs in at least two texts, is over ``min_ratio`` times as frequent in
    class 1, and has a G statistic above ``min_evidence``. At most ``max_subwords`` are selected,
    and the rest count as zero vectors. Every mean includes ``padding`` extra zero vectors, so that
    a single subword cannot dominate the prediction for a short text.
    """

    ngram_sizes: tuple[int, ...] = (3, 4, 5, 6)
    hash_bits: int = 22
    dimensions: int = 8
    min_ratio: float = 3.0
    min_evidence: float = 10.0
    max_subwords: int = 20_000
    padding: int = 1000
    weight_decay: float = 3e-4
    steps: int = 120
    learning_rate: float = 0.1
    seed: int = 0


@dataclass(frozen=True)
class SubwordModel:
    """A trained classifier: ``embeddings`` of the selected ``subwords`` and a two-class softmax."""

    settings: SubwordSettings
    subwords: np.ndarray
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return each text's class 1 probability. A text with no words has a zero embedding."""
        # The output layer is linear, so embeddings can be projected before they are averaged.
        subword_margins = np.zeros(2**self.settings.hash_bits, np.float32)
        subword_margins[self.subwords] = self.embeddings @ (
            self.output[:, 1] - self.output[:, 0]
        )
        text_margins = _SubwordBags.of(texts, self.settings).averages(
            subword_margins, self.settings.padding
        )
        return np.exp(-np.logaddexp(0, self.bias[0] - self.bias[1] - text_margins))


def train_subword_model(
    texts: pa.Array, labels: np.ndarray, weights: np.ndarray, settings: SubwordSettings
) -> SubwordModel:
    """Train on texts with 0/1 labels by minimizing weighted cross-entropy with full-batch Adam."""
    bags = _SubwordBags.of(texts, settings)
    subwords, log_ratios = _select_informative_subwords(bags, labels, settings)
    rows, columns, frequencies = _subword_frequencies(bags, subwords, settings)
    # Scale features by the geometric mean frequency and by their log-count ratio, so that more
    # discriminative subwords are learned faster (Wang and Manning, 2012).
    scale = np.exp(np.log(frequencies).sum() / max(len(frequencies), 1)) / log_ratios**2
    values = frequencies / scale[columns]
    weights = weights / max(weights.sum(), 1e-12)

    rng = np.random.default_rng(settings.seed)
    embeddings = rng.normal(0, 0.01, (len(subwords), settings.dimensions))
    output = rng.normal(0, 0.3, (settings.dimensions, 2))
    bias = np.log(np.bincount(labels, weights, 2) + [1e-3, 1e-4])
    optimizer = _AdamOptimizer([embeddings, output, bias])
    for step in range(settings.steps):
        projected = (embeddings @ output).T
        logits = bias + _sum_by_class(rows, values * projected[:, columns], len(labels))
        softmax = np.exp(logits - np.logaddexp.reduce(logits, axis=1, keepdims=True))
        logit_grads = (softmax - np.eye(2)[labels]) * weights[:, None]
        subword_grads = _sum_by_class(
            columns, values * logit_grads.T[:, rows], len(subwords)
        )
        gradients = [
            subword_grads @ output.T + settings.weight_decay * embeddings,
            embeddings.T @ subword_grads + settings.weight_decay * output,
            logit_grads.sum(axis=0),
        ]
        optimizer.step(gradients, settings.learning_rate * (1 - step / settings.steps))
    return SubwordModel(settings, subwords, embeddings / scale[:, None], output, bias)


def hash_subwords(
    vocabulary: pa.Array, settings: SubwordSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of subword hashes and each word's offsets into it.

    Words are lowercased, stripped of surrounding punctuation and wrapped in boundary markers.
    """
    hashes = [np.empty(0, np.int32)]
    counts = [np.empty(0, np.int64)]
    for start in range(0, len(vocabulary), _WORDS_PER_CHUNK):
        chunk = vocabulary.slice(start, _WORDS_PER_CHUNK).to_numpy(zero_copy_only=False)
        words = b" ".join(chunk).decode(errors="replace").lower().split(" ")
        marked_words = [f"<{word.strip(string.punctuation)}>" for word in words]
        offsets = lengths_to_offsets(
            np.fromiter(map(len, marked_words), np.int64, len(marked_words))
        )
        code_points = np.frombuffer(
            "".join(marked_words).encode("utf-32-le"), "<u4"
        ).astype(np.uint64)
        remaining_chars = offsets[1:][offsets_to_row_indices(offsets)] - np.arange(
            len(code_points)
        )

        buckets = np.empty((len(code_points), len(settings.ngram_sizes) + 1), np.int32)
        is_valid = np.zeros(buckets.shape, bool)
        shift = np.uint64(64 - settings.hash_bits)
        rolling_hashes = np.zeros_like(code_points)
        for size in range(1, max(settings.ngram_sizes) + 1):
            rolling_hashes = (
                rolling_hashes + np.roll(code_points, 1 - size)
            ) * np.uint64(0x9E3779B97F4A7C15)
            if size in settings.ngram_sizes:
                column = settings.ngram_sizes.index(size)
                buckets[:, column], is_valid[:, column] = (
                    rolling_hashes >> shift,
                    remaining_chars >= size,
                )
        word_hashes = row_sums(
            splitmix64(
                code_points << np.uint64(32) | remaining_chars.astype(np.uint64)
            ),
            offsets,
        )
        buckets[offsets[:-1], -1], is_valid[offsets[:-1], -1] = (
            word_hashes >> shift,
            True,
        )
        hashes.append(buckets[is_valid])
        counts.append(row_sums(is_valid.ravel(), offsets * buckets.shape[1], np.int64))
    return np.concatenate(hashes), lengths_to_offsets(np.concatenate(counts))


@dataclass(frozen=True)
class _SubwordBags:
    """Bag-of-subwords representation of a batch of texts."""

    words: TokenizedTexts
    subwords: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, settings: SubwordSettings) -> _SubwordBags:
        words = TokenizedTexts.of(texts)
        return cls(words, *hash_subwords(words.vocabulary, settings))

    def by_text(self, *, distinct_words: bool = False) -> Iterator[np.ndarray]:
        """Yield each text's subwords, deduplicating its words first if ``distinct_words``."""
        sizes = np.diff(self.offsets)
        for start, stop in pairwise(self.words.offsets):
            word_ids = self.words.numbers[start:stop]
            word_ids = np.unique(word_ids) if distinct_words else word_ids
            yield self.subwords[concat_ranges(self.offsets[word_ids], sizes[word_ids])]

    def averages(self, subword_values: np.ndarray, padding: int) -> np.ndarray:
        word_ids = self.words.numbers
        text_offsets = self.words.offsets
        word_sums = row_sums(subword_values[self.subwords], self.offsets, np.float64)
        counts = row_sums(np.diff(self.offsets)[word_ids], text_offsets)
        return row_sums(word_sums[word_ids], text_offsets) / np.maximum(
            counts + padding, 1
        )


def _select_informative_subwords(
    bags: _SubwordBags, labels: np.ndarray, settings: SubwordSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return the subwords to embed and their log-count ratios, normalized to (0, 1].

    Subwords are counted over each text's distinct words, so a stem with many different suffixes
    adds evidence but repeating the same word does not.
    """
    counts = np.zeros((2, 2**settings.hash_bits), np.int32)
    doc_counts = np.zeros(2**settings.hash_bits, np.int32)
    for bag, label in zip(bags.by_text(distinct_words=True), labels):
        np.add.at(counts[label], bag, np.int32(1))
        doc_counts[bag] += 1
    candidates = np.flatnonzero(doc_counts > 1)
    totals = counts.sum(axis=1, keepdims=True)
    if not totals.all():
        return candidates[:0], np.empty(0)
    rates = counts[:, candidates] / totals + 2 / totals.sum()
    ratios = rates[1] / rates[0]
    exceeds_min_ratio = ratios > max(settings.min_ratio, 1)
    candidates = candidates[exceeds_min_ratio]
    ratios = ratios[exceeds_min_ratio]
    g_scores = _g_statistic(counts[:, candidates], totals)
    top_indices = np.argsort(-g_scores, kind="stable")[: settings.max_subwords]
    # Small samples cannot reach min_evidence, so cap the threshold at half the highest score.
    threshold = min(settings.min_evidence, g_scores.max(initial=1) / 2)
    selected = top_indices[g_scores[top_indices] > threshold]
    log_ratios = np.log(ratios[selected])
    return candidates[selected], log_ratios / log_ratios.max(initial=0.01)


def _subword_frequencies(
    bags: _SubwordBags, subwords: np.ndarray, settings: SubwordSettings
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return per-bag relative frequencies of ``subwords`` as sparse (rows, columns, values)."""
    subword_to_column = np.full(2**settings.hash_bits, -1, np.int32)
    subword_to_column[subwords] = np.arange(len(subwords))
    columns = [np.empty(0, np.int64)]
    frequencies = [np.empty(0)]
    for bag in map(subword_to_column.take, bags.by_text()):
        bag_columns, counts = np.unique(bag[bag >= 0], return_counts=True)
        columns.append(bag_columns)
        frequencies.append(counts / max(len(bag) + settings.padding, 1))
    rows = offsets_to_row_indices(np.cumsum(list(map(len, columns))))
    return rows, np.concatenate(columns), np.concatenate(frequencies)


def _g_statistic(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Compute the G-test statistic for ``counts / totals`` being the same in every class."""
    statistic = np.zeros(counts.shape[1])
    for observed in (counts, totals - counts):
        for cell, class_fraction in zip(observed, totals / totals.sum()):
            statistic += (
                2
                * cell
                * np.log(
                    cell.clip(1) / (class_fraction * observed.sum(axis=0)).clip(1e-9)
                )
            )
    return statistic


def _sum_by_class(
    index: np.ndarray, values_by_class: np.ndarray, size: int
) -> np.ndarray:
    return np.column_stack(
        [np.bincount(index, values, size) for values in values_by_class]
    )


class _AdamOptimizer:
    """Adam with the default decay rates (Kingma and Ba, 2015). Updates parameters in place."""

    def __init__(self, parameters: list[np.ndarray]):
        self.state = [
            (param, np.zeros_like(param), np.zeros_like(param)) for param in parameters
        ]
        self.steps = 0

    def step(self, gradients: list[np.ndarray], learning_rate: float) -> None:
        self.steps += 1
        learning_rate *= (1 - 0.999**self.steps) ** 0.5 / (1 - 0.9**self.steps)
        for (param, first_moment, second_moment), gradient in zip(
            self.state, gradients
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            param -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-9)
