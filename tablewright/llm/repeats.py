"""Exact substring deduplication: remove long passages that occur more than once in a corpus.

A suffix array of the whole corpus would not fit in one task, so sliding windows are partitioned by
content:

1. A single scan groups the windows into segments, keyed by a minimizer (the ``core`` column) that
   identical windows share.
2. Segments whose minimizer occurs only once cannot contain a repeat. The rest are extracted from
   the texts, deduplicated and counted.
3. Each task builds suffix arrays over the segments of a batch of minimizers at a time, and counts
   identical windows.
4. The repeated windows are joined back to their documents, merged into spans and removed.

To avoid skew, a minimizer with too many distinct segments (as in a line of boilerplate) is spread
across tasks. Its segments are recursively split into shorter ones with longer minimizers, until
each minimizer has only a few segments or they are all identical.

Repeated word sequences are found by the same pipeline, with each word encoded as its hash.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.columns import as_column
from tablewright.errors import ConfigError
from tablewright.llm.arrays import (
    Batches,
    lengths_to_offsets,
    offsets_to_row_indices,
    pack_bytes,
    pack_lists,
    concat_ranges,
    row_sums,
    sized_batches,
    unpack_bytes,
)
from tablewright.llm.frames import (
    KEY_TYPE,
    join_results,
    partition_and_sort,
    row_key,
    materialize,
    normalize_text,
)
from tablewright.llm.stretches import find_segments
from tablewright.llm.suffix_array import count_windows
from tablewright.llm.words import TokenizedTexts, word_bounds
from tablewright.session import unique_name
from tablewright.skew import skew_join_aggregate

TextEncoder = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]
SpanRemover = Callable[[pa.Array, pa.Array], pa.Array]

_POSITION_FIELDS = ("core", "start", "windows", "lead", "copies")
_SEGMENT_SCHEMA = ", ".join(
    [f"owner {KEY_TYPE}", *(f"{name} BIGINT" for name in _POSITION_FIELDS)]
)
_REMOVAL_SCHEMA = (
    "n_removed BIGINT, spans ARRAY<STRUCT<start: BIGINT, stop: BIGINT>>, kept BINARY"
)
_SYMBOL_BYTES = 32
_HASH_BYTES = 8
_SUFFIX_ARRAY_BYTES = 512 << 10
_SEGMENTS_PER_BATCH = 4096
_PARTS_PER_SPLIT = 18
# A word sequence rarely averages fewer bytes per word than this, including spaces.
_MIN_WORD_BYTES = 4


def find_repeats(
    docs: DataFrame,
    min_bytes: int = 400,
    *,
    by_words: int | None = None,
    max_variants: int = 2000,
    id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Find every byte covered by a substring of ``min_bytes`` bytes that occurs more than once.

    Texts are compared as UTF-8 bytes. Occurrences may be in the same document and may overlap, but
    never cross document boundaries. Every occurrence is flagged, including the first. Adds the
    columns ``n_bytes``, ``n_removed``, ``spans`` (maximal ranges of repeated bytes, ``start``
    inclusive and ``stop`` exclusive) and ``kept`` (the remaining bytes). Minimizers with more than
    ``max_variants`` distinct segments are split, which does not affect the result.

    If ``by_words`` is set, also adds a struct column of that name with ``n_removed``, ``spans`` and
    ``kept`` for repeated sequences of that many words, regardless of their byte length. Words are
    compared by 64-bit hash, ignoring ASCII case and the whitespace between them.

    Null, empty and short texts have no spans. Duplicate rows count as repeats of each other.
    """
    if by_words is not None and by_words < 1:
        raise ConfigError("finding repeated words needs by_words >= 1")
    temp_col = unique_name("cut")
    spans = _find_spans(docs, temp_col, min_bytes, max_variants, id, text)
    removers = {temp_col: _remove_spans}
    if by_words:
        word_spans = _find_spans(
            docs,
            "by_words",
            by_words,
            max_variants,
            id,
            text,
            _word_hashes,
            _HASH_BYTES,
        )
        spans, removers["by_words"] = (
            spans.join(word_spans, "key", "full"),
            _remove_word_spans,
        )
    result_df = _apply_span_removers(docs, spans, id, text, removers)
    result_cols = {
        field: F.col(temp_col)[field] for field in ("n_removed", "spans", "kept")
    }
    n_bytes = F.octet_length(normalize_text(text)).cast("long")
    return result_df.withColumns({"n_bytes": n_bytes, **result_cols}).drop(temp_col)


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = 400,
    *,
    min_words: int | None = None,
    max_variants: int = 2000,
    id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return ``docs`` with the spans found by ``find_repeats`` removed. Null texts stay null.

    Set ``min_words`` to also remove passages of short words. The search threshold is then capped at
    four bytes times ``min_words``, and a merged span is removed if it has at least ``min_bytes``
    bytes or ``min_words`` words.

    Spans are expanded to character boundaries so that the texts remain valid UTF-8.
    """
    temp_col, length = unique_name("cut"), min_bytes
    remover = partial(_remove_spans, whole_characters=True)
    if min_words is not None:
        length = min(min_bytes, min_words * _MIN_WORD_BYTES)
        remover = partial(
            remover,
            only=partial(_meets_min_length, min_bytes=min_bytes, min_words=min_words),
        )
    spans = _find_spans(docs, temp_col, length, max_variants, id, text)
    result_df = _apply_span_removers(docs, spans, id, text, {temp_col: remover})
    cleaned_text = F.when(
        as_column(text).isNotNull(), F.col(temp_col)["kept"].cast("string")
    )
    return result_df.withColumn(text, cleaned_text).drop(temp_col)


def _find_spans(
    docs: DataFrame,
    output_col: str,
    window_units: int,
    max_variants: int,
    id: str,
    text: str,
    spell: TextEncoder = unpack_bytes,
    unit_bytes: int = 1,
) -> DataFrame:
    """Return repeated spans per ``key``, in units that ``spell`` encodes as ``unit_bytes`` each."""
    length = window_units * unit_bytes
    if length < 2 or max_variants < 1:
        raise ConfigError("finding repeats needs min_bytes >= 2 and max_variants >= 1")
    key = row_key(id, normalize_text(text))
    content = normalize_text(text).cast("binary")
    texts = docs.select(key.alias("owner"), content.alias("bytes"))
    core_length = max(length // 4, 1)
    segments = _find_segments_with_shared_minimizers(texts, length, core_length, spell)
    windows = _find_repeated_windows(
        segments, length, length - core_length, max_variants
    )
    # Ignore windows that do not start on a unit boundary.
    first = F.ceil(F.col("first") / unit_bytes)
    last = F.floor(F.col("last") / unit_bytes)
    span = F.struct(first.alias("start"), (last + window_units).alias("stop"))
    by_key = windows.filter(first <= last).groupBy(F.col("owner").alias("key"))
    return materialize(by_key.agg(F.collect_set(span).alias(output_col)), "spans")


def _apply_span_removers(
    docs: DataFrame,
    spans: DataFrame,
    id: str,
    text: str,
    removers: dict[str, SpanRemover],
) -> DataFrame:
    """Join ``spans`` to ``docs`` and replace each span column with the output of its remover."""

    def apply_remover(span_col: str, remover: SpanRemover) -> Column:
        @F.arrow_udf(_REMOVAL_SCHEMA)
        def remove_spans_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
            return remover(texts, spans)

        return remove_spans_udf(normalize_text(text).cast("binary"), span_col)

    joined_df = join_results(docs, row_key(id, normalize_text(text)), spans)
    return joined_df.withColumns(
        {name: apply_remover(name, remover) for name, remover in removers.items()}
    )


def _find_segments_with_shared_minimizers(
    texts: DataFrame, length: int, core_length: int, spell: TextEncoder
) -> DataFrame:
    emit_segments = partial(
        _emit_segments, length=length, core_length=core_length, spell=spell
    )
    positions = materialize(texts.mapInArrow(emit_segments, _SEGMENT_SCHEMA), "places")
    shared_minimizers = (
        positions.groupBy("core")
        .agg(F.sum("copies").alias("uses"))
        .filter(F.col("uses") > 1)
    )
    positions_by_doc = (
        skew_join_aggregate(positions, shared_minimizers, "core", "inner")
        .groupBy("owner")
        .agg(F.collect_set(F.struct(*_POSITION_FIELDS, "uses")).alias("places"))
    )
    extract_bytes = partial(_extract_segment_bytes, length=length, spell=spell)
    segments = skew_join_aggregate(
        texts, positions_by_doc, "owner", "inner"
    ).mapInArrow(extract_bytes, f"{_SEGMENT_SCHEMA}, uses BIGINT, bytes BINARY")
    periodic_extension = (F.col("copies") - 1) * F.col("windows")
    return _store_with_digest(segments.withColumn("run_on", periodic_extension))


def _store_with_digest(segments: DataFrame) -> DataFrame:
    prefix = F.concat_ws(" ", "core", "lead", F.lit("")).cast("binary")
    digest = F.unhex(F.sha2(F.concat(prefix, "bytes"), 256)).substr(1, 16)
    return materialize(segments.withColumn("digest", digest), "stretches")


def _find_repeated_windows(
    segments: DataFrame, length: int, max_lead: int, max_variants: int
) -> DataFrame:
    """Return the ``first`` and ``last`` start offset of each run of repeated windows, by ``owner``.

    Segments whose minimizer has few ``uses`` skip skew handling and need only a single shuffle.
    """
    is_rare = F.col("uses") <= max_variants
    matches = _search_variants(
        _deduplicate_segments(segments.filter(is_rare).repartition("core")), length
    )
    matches = matches.union(
        _search_frequent_minimizers(
            segments.filter(~is_rare), length, max_lead, max_variants
        )
    )
    return _map_matches_to_documents(segments, matches)


def _search_frequent_minimizers(
    segments: DataFrame, length: int, max_lead: int, max_variants: int
) -> DataFrame:
    """Run ``_search_variants``, recursively splitting skewed minimizers.

    The minimizers are ``max_lead`` bytes shorter than a window.
    """
    variants = materialize(_deduplicate_segments(segments), "variants")
    hot_keys = variants.groupBy("core").count().filter(F.col("count") > max_variants)
    if not max_lead or not hot_keys.count():
        return _search_variants(variants, length)
    max_lead //= _PARTS_PER_SPLIT
    parts = _split(
        skew_join_aggregate(variants, hot_keys, "core", "left_semi"), length, max_lead
    )
    parts = _store_with_digest(parts)
    matches = _search_variants(
        skew_join_aggregate(variants, hot_keys, "core", "left_anti"), length
    )
    return matches.union(
        _map_matches_to_documents(
            parts, _search_frequent_minimizers(parts, length, max_lead, max_variants)
        )
    )


def _deduplicate_segments(segments: DataFrame) -> DataFrame:
    grouped = segments.groupBy("core", "digest", "lead", "windows", "bytes")
    return grouped.agg(F.sum("copies").alias("copies"))


def _map_matches_to_documents(segments: DataFrame, matches: DataFrame) -> DataFrame:
    """Convert segment-relative match offsets to offsets within each ``owner``.

    A segment that represents a periodic run extends ``run_on`` bytes past its own windows.
    """
    return segments.join(matches, "digest").select(
        "owner",
        (F.col("start") + F.col("first")).alias("first"),
        (F.col("start") + F.col("last") + F.col("run_on")).alias("last"),
    )


def _split(variants: DataFrame, length: int, max_lead: int) -> DataFrame:
    """Split segments by the minimizer's offset in each window, in buckets of ``max_lead + 1``.

    Each part's new minimizer is the substring shared by all windows in its bucket.
    """
    lead = F.col("lead")
    step = max_lead + 1
    content = F.col("bytes")
    min_lead = lead - F.col("windows") + 1
    bucket_starts = F.explode(F.sequence(min_lead - min_lead % step, lead, F.lit(step)))
    bucket_start = F.col("near")
    bucket_end = F.least(lead, bucket_start + max_lead)
    n_windows = bucket_end - F.greatest(min_lead, bucket_start) + 1

    def slice_bytes(start: Column, size: Column) -> Column:
        return content.substr((start + 1).cast("int"), size.cast("int"))

    return variants.withColumn("near", bucket_starts).select(
        F.col("digest").alias("owner"),
        F.xxhash64(
            "core",
            bucket_start,
            slice_bytes(lead - bucket_start, F.lit(length - max_lead)),
        ).alias("core"),
        (lead - bucket_end).alias("start"),
        n_windows.alias("windows"),
        (bucket_end - bucket_start).alias("lead"),
        "copies",
        slice_bytes(lead - bucket_end, n_windows + length - 1).alias("bytes"),
        F.lit(0).alias("run_on"),
    )


def _search_variants(variants: DataFrame, length: int) -> DataFrame:
    def search_partition(batches: Batches) -> Batches:
        return (_search_batch(batch, length) for batch in _batch_by_minimizer(batches))

    partitioned_df = partition_and_sort(variants, "core")
    return partitioned_df.mapInArrow(
        search_partition, "digest BINARY, first BIGINT, last BIGINT"
    )


def _word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Encode each text as its word hashes, in the same layout as ``unpack_bytes``."""
    words = TokenizedTexts.of(texts.cast(pa.string(), safe=False))
    return words.hashes()[words.numbers].view(np.uint8), words.offsets * _HASH_BYTES


def _emit_segments(
    batches: Batches, length: int, core_length: int, spell: TextEncoder
) -> Batches:
    for batch in sized_batches(batches, "bytes"):
        chunks = find_segments(*spell(batch["bytes"]), length, core_length)
        if segment_batches := list(map(pa.record_batch, chunks)):
            positions = pa.concat_batches(segment_batches)
            yield positions.select(_POSITION_FIELDS).add_column(
                0, "owner", batch["owner"].take(positions["text"])
            )


def _extract_segment_bytes(
    batches: Batches, length: int, spell: TextEncoder
) -> Batches:
    for batch in sized_batches(batches, "bytes"):
        data, offsets = spell(batch["bytes"])
        positions = pa.RecordBatch.from_struct_array(batch["places"].flatten())
        rows = batch["places"].value_parent_indices().to_numpy()
        starts = offsets[rows] + positions["start"].to_numpy()
        stops = starts + positions["windows"].to_numpy() + length - 1
        for indices in map(
            list, batched(np.argsort(starts).tolist(), _SEGMENTS_PER_BATCH)
        ):
            segment_bytes = [
                data[a:b].tobytes() for a, b in zip(starts[indices], stops[indices])
            ]
            segments = positions.take(indices).add_column(
                0, "owner", batch["owner"].take(rows[indices])
            )
            yield segments.append_column("bytes", pa.array(segment_bytes, pa.binary()))


def _batch_by_minimizer(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Rebatch minimizer-sorted rows, one batch per suffix array, never splitting a minimizer."""
    pending = []
    for batch in sized_batches(batches, "bytes", _SUFFIX_ARRAY_BYTES):
        minimizers = batch["core"].to_numpy()
        if last_group_start := int(np.searchsorted(minimizers, minimizers[-1])):
            yield pa.concat_batches([*pending, batch.slice(0, last_group_start)])
            pending = []
        pending.append(batch.slice(last_group_start))
    if pending:
        yield pa.concat_batches(pending)


def _search_batch(variants: pa.RecordBatch, length: int) -> pa.RecordBatch:
    """Pad segments to align each minimizer to a symbol boundary, then find repeated windows."""
    width = min(_SYMBOL_BYTES, length)
    data, offsets = unpack_bytes(variants["bytes"])
    sizes = np.diff(offsets)
    padding = -variants["lead"].to_numpy() % width
    padded_offsets = lengths_to_offsets((padding + sizes + width - 1) // width * width)
    starts = padded_offsets[:-1] + padding
    n_windows = variants["windows"].to_numpy()
    text = np.zeros(padded_offsets[-1], np.uint8)
    weights = np.zeros(padded_offsets[-1], np.uint8)
    text[concat_ranges(starts, sizes)] = data
    weights[concat_ranges(starts, n_windows)] = np.repeat(
        np.minimum(variants["copies"], 2), n_windows
    )

    is_repeated = count_windows(text.reshape(-1, width), weights, length) > 1
    first, stop = np.flatnonzero(np.diff(is_repeated, prepend=False)).reshape(-1, 2).T
    row = np.searchsorted(starts, first, side="right") - 1
    positions = {"first": first - starts[row], "last": stop - 1 - starts[row]}
    return pa.record_batch({"digest": variants["digest"].take(row), **positions})


def _meets_min_length(run: np.ndarray, min_bytes: int, min_words: int) -> bool:
    return len(run) >= min_bytes or len(run.tobytes().split()) >= min_words


def _remove_word_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Apply ``_remove_spans`` to spans given as word offsets. Returned spans use byte offsets."""
    data, offsets = unpack_bytes(texts)
    span_offsets = lengths_to_offsets(spans.value_lengths().fill_null(0).to_numpy())
    starts, stops = (field.to_numpy().copy() for field in spans.flatten().flatten())
    for row in np.flatnonzero(np.diff(span_offsets)):
        row_slice = slice(span_offsets[row], span_offsets[row + 1])
        bounds = word_bounds(data[offsets[row] : offsets[row + 1]])
        starts[row_slice], stops[row_slice] = (
            bounds[starts[row_slice], 0],
            bounds[stops[row_slice] - 1, 1],
        )
    byte_spans = pa.record_batch({"start": starts, "stop": stops})
    return _remove_spans(texts, pack_lists(byte_spans.to_struct_array(), span_offsets))


def _remove_spans(
    texts: pa.Array,
    spans: pa.Array,
    whole_characters: bool = False,
    only: Callable[[np.ndarray], bool] | None = None,
) -> pa.Array:
    """Merge each text's overlapping or adjacent spans and remove them from the text.

    If ``only`` is given, a merged span is removed only if its bytes satisfy that predicate.
    """
    data, offsets = unpack_bytes(texts)
    rows = offsets_to_row_indices(
        lengths_to_offsets(spans.value_lengths().fill_null(0).to_numpy())
    )
    starts, stops = (
        offsets[rows] + field.to_numpy() for field in spans.flatten().flatten()
    )
    if whole_characters:
        for _ in range(3):
            starts -= (starts > offsets[rows]) & (data[starts] >> 6 == 0b10)
            stops += (stops < offsets[rows + 1]) & (
                data.take(stops, mode="clip") >> 6 == 0b10
            )
    order = np.argsort(starts)
    starts, stops = starts[order], np.maximum.accumulate(stops[order])
    is_new_span = np.ones(len(rows), bool)
    is_new_span[1:] = (starts[1:] > stops[:-1]) | (rows[1:] != rows[:-1])
    rows, starts, stops = (
        rows[is_new_span],
        starts[is_new_span],
        stops[np.roll(is_new_span, -1)],
    )
    if only:
        should_remove = np.fromiter(
            (only(data[a:b]) for a, b in zip(starts, stops)), bool, len(rows)
        )
        rows, starts, stops = (
            rows[should_remove],
            starts[should_remove],
            stops[should_remove],
        )

    span_offsets = np.searchsorted(rows, np.arange(len(offsets)))
    n_removed = row_sums(stops - starts, span_offsets)
    run_lengths = np.diff(
        np.column_stack([starts, stops]).ravel(), prepend=0, append=len(data)
    )
    remaining_bytes = data[np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)]
    merged_spans = pa.record_batch(
        {"start": starts - offsets[rows], "stop": stops - offsets[rows]}
    )
    columns = {
        "n_removed": n_removed,
        "spans": pack_lists(merged_spans.to_struct_array(), span_offsets),
        "kept": pack_bytes(remaining_bytes, offsets - lengths_to_offsets(n_removed)),
    }
    return pa.record_batch(columns).to_struct_array()
