"""Near-duplicate document detection by Jaccard similarity of word shingles.

1. Compute a HyperMinHash sketch of each shingle set in one scan. Identical sets share one node.
2. Build candidate groups from nodes that share an LSH band and whose estimated similarity is close
   to or above the threshold.
3. Build full shingle sets for the candidates only, and verify every link with exact similarity.
"""

from __future__ import annotations

import math
from fractions import Fraction
from functools import partial
from itertools import pairwise
from statistics import NormalDist

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.errors import ConfigError
from tablewright.llm.arrays import (
    Batches,
    lengths_to_offsets,
    pack_bytes,
    concat_ranges,
    row_sums,
    splitmix64,
    sized_batches,
    unpack_bytes,
)
from tablewright.llm.components import with_component
from tablewright.llm.frames import (
    KEY_TYPE,
    join_results,
    row_key,
    materialize,
    store_numbered,
    normalize_text,
)
from tablewright.llm.group_links import connect_within_groups
from tablewright.llm.hyperminhash import (
    BUCKETS,
    band_keys,
    choose_band_width,
    estimate_jaccard,
    sketch,
)
from tablewright.llm.words import TokenizedTexts
from tablewright.skew import skew_join_aggregate

_SKETCH_DTYPE = np.dtype([("size", "<i8"), ("registers", "<u2", BUCKETS)])
# When sizing a block, this many shingles count as one document.
_SHINGLES_PER_DOC = 1000


def find_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    *,
    id: str = "doc_id",
    text: str = "text",
    **options,
) -> DataFrame:
    """Group near-duplicate documents, adding ``n_shingles``, ``component_id`` and ``kept``.

    Two documents are linked if the Jaccard similarity of their shingle sets is at least
    ``threshold``. ``component_id`` is the smallest id in the connected component, and ``kept`` is
    true if it equals the document's id. Shingles are compared by 64-bit hash. The ``options`` are:

    - ``shingle_words=5``: words per shingle. A shorter text is a single shingle.
    - ``miss_rate=1e-6``: the approximate false negative rate for a pair at the threshold, applied
      separately to LSH banding and to the sketch estimate. It is far lower for more similar pairs.
    - ``block_docs=512``: the block size for pairwise comparison within a large group.

    A text with no words is never linked, and rows are not linked just because they share an id.
    Null ids sort last.
    """
    groups = _find_duplicate_groups(docs, threshold, id, text, **options)
    component_id = F.col("first.id").alias("component_id")
    is_kept = F.col("key.id").eqNullSafe(F.col("first.id")).alias("kept")
    results = groups.select("key", "n_shingles", component_id, is_kept)
    return join_results(docs, row_key(id, normalize_text(text)), results)


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    *,
    id: str = "doc_id",
    text: str = "text",
    **options,
) -> DataFrame:
    """Keep exactly one row per ``find_near_duplicates`` group, choosing the smallest id."""
    representatives = _find_duplicate_groups(
        docs, threshold, id, text, **options
    ).filter(F.col("key") == F.col("first"))
    rows = docs.select(
        row_key(id, normalize_text(text)).alias("key"), F.struct("*").alias("row")
    )
    representatives = materialize(representatives.select("key", "copies"), "firsts")
    result = rows.join(representatives.filter(F.col("copies") == 1), "key", "left_semi")
    duplicate_keys = representatives.filter(F.col("copies") > 1)
    if not duplicate_keys.isEmpty():
        deduplicated = skew_join_aggregate(
            rows, duplicate_keys, "key", "left_semi"
        ).dropDuplicates(["key"])
        result = result.union(deduplicated)
    return result.select("row.*")


def shingle_sets(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as a flat array plus offsets."""
    words = TokenizedTexts.of(texts)
    lengths = np.diff(words.offsets)
    padding = np.where(lengths > 0, np.maximum(shingle_words - lengths, 0), 0)
    hashes = np.insert(
        words.hashes()[words.numbers], np.repeat(words.offsets[1:], padding), 0
    )
    rolling_hashes = np.zeros(max(len(hashes) - shingle_words + 1, 0), np.uint64)
    for position in range(shingle_words):
        rolling_hashes *= np.uint64(0x9E3779B97F4A7C15)
        rolling_hashes += hashes[position : position + len(rolling_hashes)]
    counts = np.maximum(lengths + padding - shingle_words + 1, 0)
    shingles = splitmix64(
        rolling_hashes[
            concat_ranges(lengths_to_offsets(lengths + padding)[:-1], counts)
        ]
    )
    offsets = lengths_to_offsets(counts)
    for start, stop in pairwise(offsets.tolist()):
        shingles[start:stop].sort()
    is_new = np.ones(len(shingles), bool)
    is_new[1:] = shingles[1:] != shingles[:-1]
    is_new[offsets[:-1][counts > 0]] = True
    return shingles[is_new], lengths_to_offsets(row_sums(is_new, offsets, np.int64))


def _find_duplicate_groups(
    docs: DataFrame,
    threshold: float,
    id: str,
    text: str,
    shingle_words: int = 5,
    miss_rate: float = 1e-6,
    block_docs: int = 512,
) -> DataFrame:
    """Return ``copies``, ``n_shingles`` and the group representative (``first``) per ``key``."""
    if (
        not (0 < threshold <= 1 and 0 < miss_rate < 1)
        or min(shingle_words, block_docs) < 1
    ):
        raise ConfigError(
            "threshold and miss_rate are shares, and sizes must be positive"
        )
    texts = docs.select(
        row_key(id, normalize_text(text)).alias("key"),
        normalize_text(text).alias("text"),
    )
    sketches = store_numbered(
        texts.mapInArrow(
            partial(_sketch_texts, shingle_words=shingle_words),
            f"key {KEY_TYPE}, n_shingles BIGINT, digest BINARY, sketch BINARY",
        ),
        "sketches",
    )
    has_words = F.col("n_shingles") > 0
    id_nulls_last = F.struct(F.col("key.id").isNull(), "key")
    node = F.struct(F.col("row").alias("node"), "key", "n_shingles", "sketch")
    distinct_sets = (
        sketches.filter(has_words)
        .groupBy("digest")
        .agg(F.min_by(node, id_nulls_last).alias("set"))
    )
    nodes = materialize(distinct_sets.select("digest", "set.*"), "distinct_sets")

    candidate_groups = _find_candidate_groups(nodes, threshold, miss_rate, block_docs)
    load = (1 + F.col("n_shingles") / _SHINGLES_PER_DOC) / block_docs
    candidates = candidate_groups.join(nodes, "node").select(
        "group", "node", load.alias("load"), "key"
    )
    candidate_shingles = materialize(
        _with_text(candidates, texts).mapInArrow(
            partial(_build_shingle_sets, shingle_words=shingle_words),
            "group BIGINT, node BIGINT, load DOUBLE, payload BINARY",
        ),
        "shingle_sets",
    )
    components = connect_within_groups(
        candidate_shingles.drop("payload"),
        candidate_shingles.select("node", "payload"),
        partial(
            _ExactComparator, threshold=Fraction(threshold).limit_denominator(10**6)
        ),
    )

    labeled_nodes = materialize(
        with_component(nodes.select("digest", "node", "key"), components), "placed"
    )
    representatives = labeled_nodes.groupBy("component").agg(
        F.min_by("key", id_nulls_last).alias("first")
    )
    by_digest = skew_join_aggregate(labeled_nodes, representatives, "component").select(
        "digest", "first"
    )
    key_counts = sketches.groupBy("key", "n_shingles", "digest").agg(
        F.count("*").alias("copies")
    )
    return skew_join_aggregate(key_counts, by_digest, "digest").withColumn(
        "first", F.coalesce("first", "key")
    )


def _find_candidate_groups(
    nodes: DataFrame, threshold: float, miss_rate: float, block_docs: int
) -> DataFrame:
    """Return the candidate ``group`` of each ``node`` whose sketch suggests a near duplicate."""
    payloads = nodes.select("node", F.col("sketch").alias("payload"))
    emit_bands = partial(_emit_lsh_bands, width=choose_band_width(threshold, miss_rate))
    bands = payloads.mapInArrow(emit_bands, "band BIGINT, node BIGINT")
    # Near duplicates share many bands. Deriving group ids from the members deduplicates the groups.
    shared_bands = (
        bands.groupBy("band")
        .agg(F.count("*").alias("size"), F.bit_xor(F.xxhash64("node")).alias("group"))
        .filter(F.col("size") > 1)
    )
    members = (
        skew_join_aggregate(bands, shared_bands, "band", "inner")
        .select("group", "node")
        .distinct()
    )
    error_margin = -NormalDist().inv_cdf(miss_rate) * math.sqrt(
        threshold * (1 - threshold) / BUCKETS
    )
    components = connect_within_groups(
        members.withColumn("load", F.lit(1 / block_docs)),
        payloads,
        # Allow a few extra registers: counts of rare mismatches have a heavier tail than the normal
        # approximation predicts.
        partial(
            _SketchComparator, least_estimate=threshold - error_margin - 4 / BUCKETS
        ),
    )
    endpoints = F.explode(F.array("node", "component")).alias("node")
    return components.select(F.col("component").alias("group"), endpoints).distinct()


def _with_text(candidates: DataFrame, texts: DataFrame) -> DataFrame:
    """Join candidates to their text, deduplicating repeated input rows."""
    return skew_join_aggregate(texts, candidates, "key", "inner").drop("key").distinct()


def _sketch_texts(batches: Batches, shingle_words: int) -> Batches:
    for batch in sized_batches(batches, "text"):
        shingles, offsets = shingle_sets(batch["text"], shingle_words)
        sketches = np.empty(len(batch), _SKETCH_DTYPE)
        sketches["size"], sketches["registers"] = np.diff(offsets), sketch(
            shingles, offsets
        )
        yield pa.record_batch(
            {
                "key": batch["key"],
                "n_shingles": np.diff(offsets),
                "digest": [
                    xxhash.xxh3_128_digest(shingles[a:b]) for a, b in pairwise(offsets)
                ],
                "sketch": pack_bytes(sketches, np.arange(len(offsets))),
            }
        )


def _emit_lsh_bands(batches: Batches, width: int) -> Batches:
    for batch in batches:
        keys = band_keys(
            unpack_bytes(batch["payload"])[0].view(_SKETCH_DTYPE)["registers"], width
        )
        nodes = np.repeat(batch["node"].to_numpy(), keys.shape[1])
        yield pa.record_batch({"band": keys.ravel(), "node": nodes})


def _build_shingle_sets(batches: Batches, shingle_words: int) -> Batches:
    for batch in sized_batches(batches, "text"):
        payload = pack_bytes(*shingle_sets(batch["text"], shingle_words))
        yield batch.select(["group", "node", "load"]).append_column("payload", payload)


class _SketchComparator:
    """Compare the members of a tile by estimated Jaccard similarity."""

    def __init__(self, payloads: pa.Array, least_estimate: float):
        sketches = unpack_bytes(payloads)[0].view(_SKETCH_DTYPE)
        self.sizes = sketches["size"]
        self.registers = sketches["registers"]
        self.least_estimate = least_estimate

    def __call__(self, member: int, candidates: np.ndarray) -> np.ndarray:
        estimates = estimate_jaccard(
            self.registers[member],
            self.sizes[member],
            self.registers[candidates],
            self.sizes[candidates],
        )
        return candidates[estimates >= self.least_estimate]


class _ExactComparator:
    """Compare the members of a tile by exact Jaccard similarity, indexing only shared shingles."""

    def __init__(self, payloads: pa.Array, threshold: Fraction):
        data, offsets = unpack_bytes(payloads)
        _, shingle_ids, doc_freqs = np.unique(
            data.view(np.uint64), return_inverse=True, return_counts=True
        )
        is_shared = doc_freqs[shingle_ids] > 1
        self.sizes = np.diff(offsets) // 8
        self.shared = row_sums(is_shared, offsets // 8, np.int64)
        self.numbers, self.starts = shingle_ids[is_shared], lengths_to_offsets(
            self.shared
        )
        self.holder = np.full(len(doc_freqs), -1, np.int32)
        self.threshold = threshold

    def __call__(self, member: int, candidates: np.ndarray) -> np.ndarray:
        max_overlap = np.minimum(self.shared[member], self.shared[candidates])
        candidates = self._reaching(member, candidates, max_overlap)
        self.holder[self.numbers[self.starts[member] : self.starts[member + 1]]] = (
            member
        )
        shingle_ids = self.numbers[
            concat_ranges(self.starts[candidates], self.shared[candidates])
        ]
        overlap = row_sums(
            self.holder[shingle_ids] == member,
            lengths_to_offsets(self.shared[candidates]),
            np.int64,
        )
        return self._reaching(member, candidates, overlap)

    def _reaching(
        self, member: int, candidates: np.ndarray, overlap: np.ndarray
    ) -> np.ndarray:
        union = self.sizes[member] + self.sizes[candidates] - overlap
        return candidates[
            overlap * self.threshold.denominator >= union * self.threshold.numerator
        ]
