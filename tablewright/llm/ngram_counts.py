"""Distributed n-gram counting, with corpus-wide totals joined back to every occurrence.

The corpus is stored in blocks of a few megabytes. For each order, a block pre-aggregates its counts
and sends each n-gram at most once, as a 64-bit hash, to the shard that owns the hash. The shard
sums the counts and responds with the totals. This avoids skew: an n-gram that makes up a third of
the corpus costs no more than any other that occurs in every block, and no task holds more than one
block or one shard.

An n-gram is "shared" if it occurs in the training data and appears in multiple blocks. Otherwise
the block's local count is the total, and the shard responds with 0. An n-gram can be shared only if
both of its (n-1)-grams are, so the responses for one order prune many requests for the next.

Blocks and responses are bucketed by block, so responses are shuffled once and blocks never are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, PandasCogroupedOps
from pyspark.sql import functions as F

from tablewright.llm.arrays import (
    Batches,
    consecutive_groups,
    lengths_to_offsets,
    pack_bytes,
    pack_lists,
    splitmix64,
    sized_batches,
    unpack_bytes,
)
from tablewright.llm.frames import (
    BucketedDatabase,
    partition_and_sort,
    materialize,
    store_numbered,
)
from tablewright.llm.words import TokenizedTexts

# Document roles: n-grams are counted in one of two training splits, or only looked up.
RETAINED, DELETED, UNCOUNTED = 0, 1, 2

_END_HASH, _START_HASH = 0, 1
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_REQUEST_SCHEMA = (
    "block BIGINT, shard BIGINT, hashes BINARY,"
    " pooled BINARY, large_pooled BINARY, deleted BINARY, large_deleted BINARY"
)
_RESPONSE_SCHEMA = (
    "block BIGINT, shard BIGINT,"
    " pooled BINARY, large_pooled BINARY, retained BINARY, large_retained BINARY, types BIGINT"
)
_LARGE_COUNT = 255
_BYTES_PER_TOKEN = 6


@dataclass(frozen=True)
class TokenBlock:
    """A block of documents stored as a flat token array, with an end token after each document."""

    doc_ids: pa.Array
    roles: np.ndarray
    offsets: np.ndarray
    vocabulary: np.ndarray
    tokens: np.ndarray

    @classmethod
    def from_row(cls, row: pa.RecordBatch | pa.Table) -> TokenBlock:
        docs = row["docs"][0].values
        offsets = lengths_to_offsets(docs.field("length").to_numpy())
        byte_planes = pa.decompress(
            row["tokens"][0].as_buffer(), 4 * int(offsets[-1]), "zstd"
        )
        tokens = (
            np.column_stack(np.frombuffer(byte_planes, np.uint8).reshape(4, -1))
            .view("<i4")
            .ravel()
        )
        vocabulary = np.frombuffer(row["vocabulary"][0].as_py(), np.uint64)
        return cls(
            docs.field("id"), docs.field("role").to_numpy(), offsets, vocabulary, tokens
        )

    def token_roles(self) -> np.ndarray:
        return np.repeat(self.roles, np.diff(self.offsets))

    def deleted_part(self) -> TokenBlock:
        """Return a block with only the ``DELETED`` (held-out) documents and their vocabulary."""
        is_deleted = self.roles == DELETED
        offsets = lengths_to_offsets(np.diff(self.offsets)[is_deleted])
        word_ids, tokens = np.unique(
            self.tokens[self.token_roles() == DELETED], return_inverse=True
        )
        doc_ids = self.doc_ids.filter(is_deleted)
        vocabulary = self.vocabulary[word_ids]
        return TokenBlock(doc_ids, self.roles[is_deleted], offsets, vocabulary, tokens)

    def ngrams(self, order: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted distinct n-gram hashes and the index of the one ending at each token.

        Each document is left-padded with start tokens as needed.
        """
        if order == 1:
            unique_hashes, ngram_ids = np.unique(self.vocabulary, return_inverse=True)
            return unique_hashes, ngram_ids[self.tokens]
        hashes = word_hashes = self.vocabulary[self.tokens]
        for _ in range(order - 1):
            contexts = np.roll(hashes, 1)
            contexts[self.offsets[:-1]] = _START_HASH
            hashes = splitmix64(contexts * _HASH_MULTIPLIER + word_hashes)
        return np.unique(hashes, return_inverse=True)


@dataclass(frozen=True)
class CountedCorpus:
    """The materialized token blocks of a corpus and the shards' count responses (``answers``)."""

    blocks: DataFrame
    answers: DataFrame
    order: int
    docs: tuple[int, int]
    tokens: tuple[int, int]
    vocabulary_size: int

    def map_blocks(
        self,
        func: Callable[[TokenBlock, Iterator[np.ndarray]], pa.Table],
        schema: str,
        *,
        deleted: bool = False,
    ) -> DataFrame:
        """Apply ``func`` to each block and its per-token counts, one array per n-gram order.

        Each count is the training frequency of the n-gram ending at that token. If ``deleted`` is
        set, blocks contain only ``DELETED`` documents and counts cover only ``RETAINED`` ones.
        """
        order = self.order

        def apply_with_counts(row: pa.Table, answers: pa.Table) -> pa.Table:
            block = TokenBlock.from_row(row)
            if deleted:
                block = block.deleted_part()
                return func(block, _retained_counts_by_token(block, answers, order))
            return func(block, _counts_by_token(block, answers, order))

        by_block = _cogroup_by_block(
            self.blocks, self.answers, "retained" if deleted else "pooled"
        )
        return by_block.applyInArrow(apply_with_counts, schema)


def count_ngrams(docs: DataFrame, order: int, block_bytes: int) -> CountedCorpus:
    """Count n-grams up to ``order`` in rows of ``id``, ``role`` and non-null ``text``."""
    blocks = docs.mapInArrow(
        partial(_make_blocks, block_bytes=block_bytes),
        "docs ARRAY<STRUCT<id: BIGINT, role: INT, length: BIGINT>>, "
        "vocabulary BINARY, tokens BINARY",
    )
    buckets = BucketedDatabase.sized_for(docs)
    blocks = store_numbered(blocks, "token_blocks", buckets).withColumnRenamed(
        "row", "block"
    )
    by_role = (
        blocks.select(F.inline("docs"))
        .groupBy("role")
        .agg(F.count("*"), F.sum("length"))
    )
    sizes = {role: (n_docs, n_tokens) for role, n_docs, n_tokens in by_role.collect()}
    shards = (
        sum(n_tokens for _, n_tokens in sizes.values())
        * _BYTES_PER_TOKEN
        // block_bytes
        + 1
    )

    requests = blocks.mapInArrow(
        partial(_build_unigram_requests, shards=shards), _REQUEST_SCHEMA
    )
    answers = _exchange_counts(requests, 1, buckets)
    for n in range(2, order + 1):
        build_requests = partial(_build_count_requests, order=n, shards=shards)
        requests = _cogroup_by_block(blocks, answers, "pooled").applyInArrow(
            build_requests, _REQUEST_SCHEMA
        )
        answers = _exchange_counts(requests, n, buckets)
    vocabulary_size = (
        answers.where(F.col("order") == 1).agg(F.sum("types")).first()[0] or 0
    )
    n_docs, n_tokens = zip(*(sizes.get(role, (0, 0)) for role in (RETAINED, DELETED)))
    return CountedCorpus(
        blocks, answers.drop("types"), order, n_docs, n_tokens, vocabulary_size
    )


def _cogroup_by_block(
    blocks: DataFrame, answers: DataFrame, count_col: str
) -> PandasCogroupedOps:
    answers = answers.select("block", "order", "shard", count_col, f"large_{count_col}")
    return blocks.groupBy("block").cogroup(answers.groupBy("block"))


def _exchange_counts(
    requests: DataFrame, order: int, buckets: BucketedDatabase
) -> DataFrame:
    """Materialize the responses for this order and return them with those of all lower orders."""
    answers = partition_and_sort(requests, "shard").mapInArrow(
        _build_count_responses, _RESPONSE_SCHEMA
    )
    answers = answers.repartition(buckets.count, "block").withColumn(
        "order", F.lit(order)
    )
    return materialize(answers, "ngram_totals", buckets, key="block")


def _pack_counts(
    count_col: str, counts: np.ndarray, offsets: np.ndarray
) -> dict[str, pa.Array]:
    """Pack counts into rows at ``offsets``, one byte each; large ones go in an overflow column."""
    large_indices = np.flatnonzero(counts >= _LARGE_COUNT)
    return {
        count_col: pack_bytes(
            np.minimum(counts, _LARGE_COUNT).astype(np.uint8), offsets
        ),
        f"large_{count_col}": pack_bytes(
            counts[large_indices].astype("<i8"), np.searchsorted(large_indices, offsets)
        ),
    }


def _unpack_counts(count_col: str, batch: pa.RecordBatch) -> np.ndarray:
    counts = unpack_bytes(batch[count_col])[0].astype(np.int64)
    counts[counts == _LARGE_COUNT] = unpack_bytes(batch[f"large_{count_col}"])[0].view(
        "<i8"
    )
    return counts


def _make_blocks(batches: Batches, block_bytes: int) -> Batches:
    for batch in sized_batches(batches, "text", block_bytes):
        words = TokenizedTexts.of(batch["text"])
        vocabulary = np.append(words.hashes(), np.uint64(_END_HASH))
        tokens = np.insert(
            words.numbers, words.offsets[1:], len(vocabulary) - 1
        ).astype("<i4")
        # Group bytes by significance to improve compression.
        byte_planes = np.ascontiguousarray(tokens.view(np.uint8).reshape(-1, 4).T)
        docs = batch.select(["id", "role"]).append_column(
            "length", np.diff(words.offsets) + 1
        )
        yield pa.record_batch(
            {
                "docs": pack_lists(docs.to_struct_array(), [0, len(docs)]),
                "vocabulary": [vocabulary.tobytes()],
                "tokens": [pa.compress(byte_planes, "zstd", asbytes=True)],
            }
        )


def _build_unigram_requests(batches: Batches, shards: int) -> Batches:
    for row in (batch.slice(i, 1) for batch in batches for i in range(len(batch))):
        yield from _build_count_requests(row, None, order=1, shards=shards).to_batches()


def _build_count_requests(
    row: pa.RecordBatch | pa.Table, answers: pa.Table | None, *, order: int, shards: int
) -> pa.Table:
    """Build a block's count requests for one order, pruned using the lower-order ``answers``."""
    block = TokenBlock.from_row(row)
    prev_counts = None
    for _, shared_counts in _shared_counts_by_token(block, answers, order - 1):
        prev_counts = shared_counts
    hashes, ngram_ids = block.ngrams(order)
    candidate_ids = _select_candidate_ngrams(block, ngram_ids, prev_counts)
    role_counts = np.bincount(
        3 * ngram_ids + block.token_roles(), minlength=3 * len(hashes)
    )
    hashes, (retained, deleted, _) = (
        hashes[candidate_ids],
        role_counts.reshape(-1, 3).take(candidate_ids, axis=0).T,
    )
    shard_ids = ((hashes >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)).astype(
        np.int64
    )
    offsets = np.flatnonzero(np.diff(shard_ids, prepend=-1, append=shards))
    return pa.table(
        {
            "block": pa.repeat(row["block"][0], len(offsets) - 1),
            "shard": shard_ids[offsets[:-1]],
            "hashes": pack_bytes(hashes, offsets),
            **_pack_counts("pooled", retained + deleted, offsets),
            **_pack_counts("deleted", deleted, offsets),
        }
    )


def _select_candidate_ngrams(
    block: TokenBlock, ngram_ids: np.ndarray, prev_counts: np.ndarray | None
) -> np.ndarray:
    """Return the ids of the n-grams that may be shared or that occur in ``DELETED`` documents.

    ``prev_counts`` holds each token's shared count for the previous order, or is None for unigrams.
    """
    if prev_counts is not None:
        suffix_shared = prev_counts > 0
        prefix_shared = np.roll(suffix_shared, 1)
        prefix_shared[block.offsets[:-1]] = True
        ngram_ids = ngram_ids[
            (suffix_shared & prefix_shared) | (block.token_roles() == DELETED)
        ]
    return np.flatnonzero(np.bincount(ngram_ids))


def _build_count_responses(batches: Batches) -> Batches:
    """Sum the counts in each shard and yield each block's totals in request order.

    A shard's first row holds its number of distinct training n-grams in ``types``. A block
    receives ``retained`` totals only for the n-grams in its own ``DELETED`` documents.
    """
    for shard in consecutive_groups(batches, "shard"):
        hashes, offsets = unpack_bytes(shard["hashes"])
        ngram_ids = np.unique(hashes.view(np.uint64), return_inverse=True)[1]
        deleted = _unpack_counts("deleted", shard)
        pooled = np.bincount(ngram_ids, _unpack_counts("pooled", shard))
        shared_counts = np.where(np.bincount(ngram_ids) > 1, pooled, 0)
        retained = pooled - np.bincount(ngram_ids, deleted)
        deleted_indices = np.flatnonzero(deleted)
        offsets = offsets // 8
        types = np.zeros(len(shard), np.int64)
        types[0] = np.count_nonzero(pooled)
        response_cols = {
            **_pack_counts("pooled", shared_counts[ngram_ids], offsets),
            **_pack_counts(
                "retained",
                retained[ngram_ids[deleted_indices]],
                np.searchsorted(deleted_indices, offsets),
            ),
            "types": types,
        }
        yield pa.record_batch(
            {"block": shard["block"], "shard": shard["shard"], **response_cols}
        )


def _unpack_response_counts(
    answers: pa.Table, order: int, count_col: str
) -> np.ndarray:
    """Return a block's totals for one order, aligned with the n-grams it requested."""
    shards = answers.filter(pc.equal(answers["order"], order)).sort_by("shard")
    batch = next(consecutive_groups(shards.to_batches(), "order"), None)
    return np.zeros(0, np.int64) if batch is None else _unpack_counts(count_col, batch)


def _shared_counts_by_token(
    block: TokenBlock, answers: pa.Table, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each order, yield every token's n-gram id and total count (0 if not shared)."""
    shared_counts = None
    for n in range(1, order + 1):
        hashes, ngram_ids = block.ngrams(n)
        totals = np.zeros(len(hashes), np.int64)
        totals[_select_candidate_ngrams(block, ngram_ids, shared_counts)] = (
            _unpack_response_counts(answers, n, "pooled")
        )
        shared_counts = totals[ngram_ids]
        yield ngram_ids, shared_counts


def _counts_by_token(
    block: TokenBlock, answers: pa.Table, order: int
) -> Iterator[np.ndarray]:
    is_counted = block.token_roles() != UNCOUNTED
    for ngram_ids, shared_counts in _shared_counts_by_token(block, answers, order):
        local_counts = np.bincount(ngram_ids[is_counted], minlength=len(ngram_ids))
        yield np.maximum(shared_counts, local_counts[ngram_ids])


def _retained_counts_by_token(
    deleted: TokenBlock, answers: pa.Table, order: int
) -> Iterator[np.ndarray]:
    for n in range(1, order + 1):
        yield _unpack_response_counts(answers, n, "retained")[deleted.ngrams(n)[1]]
