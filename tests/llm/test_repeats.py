import random
import re
from collections import Counter
from itertools import groupby, product

import numpy as np
import pytest

from tablewright.llm.repeats import find_repeats, remove_repeats
from tablewright.llm.stretches import find_segments
from tablewright.llm.suffix_array import count_windows, suffix_array
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    documents,
    make_edge_case_documents,
    generate_text,
    split_into_words,
)
from tests.support import assert_rows


def brute_force(rows, length):
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        t[i : i + length] for t in texts for i in range(len(t) - length + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        removal_mask = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if window_counts[text[i : i + length]] > 1:
                removal_mask[i : i + length] = b"\1" * length
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(text)), removal_mask.__getitem__)
            if is_removed
        ]
        spans = tuple((run[0], run[-1] + 1) for run in runs)
        remaining_bytes = bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )
        yield doc_id, len(text), sum(removal_mask), spans, remaining_bytes


def brute_force_by_words(rows, length):
    doc_words = [tuple(split_into_words(text)) for _, text in rows]
    window_counts = Counter(
        w[i : i + length] for w in doc_words for i in range(len(w) - length + 1)
    )
    for (_, text), words in zip(rows, doc_words):
        text = (text or "").encode()
        word_spans = [word.span() for word in re.finditer(rb"[^\x20\x09-\x0D]+", text)]
        removal_mask = bytearray(len(text))
        for i in range(len(words) - length + 1):
            if window_counts[words[i : i + length]] > 1:
                start = word_spans[i][0]
                stop = word_spans[i + length - 1][1]
                removal_mask[start:stop] = b"\1" * (stop - start)
        spans = tuple(run.span() for run in re.finditer(b"\1+", removal_mask))
        yield sum(removal_mask), spans, bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )


def check(spark, rows, length, **options):
    result_df = find_repeats(documents(spark, rows), length, **options)
    actual = [
        (
            row.doc_id,
            row.n_bytes,
            row.n_removed,
            tuple(map(tuple, row.spans)),
            bytes(row.kept),
        )
        for row in result_df.collect()
    ]
    assert_rows(actual, list(brute_force(rows, length)))
    return result_df


def test_suffix_array_matches_naive_sort():
    rng = random.Random(0)
    texts = [list(text) for size in range(8) for text in product(range(3), repeat=size)]
    texts += [
        rng.choices(range(alphabet_size), k=700)
        for alphabet_size in (1, 2, 2, 3, 50, 5000)
    ]
    texts += [rng.choices(range(2), k=period) * 40 + [1] for period in range(2, 12)]
    for text in texts:
        expected = sorted(range(len(text)), key=lambda start: text[start:])
        assert suffix_array(np.array(text, int)).tolist() == expected


@pytest.mark.parametrize("width, length", [(1, 3), (3, 3), (4, 6), (4, 8), (2, 9)])
def test_counts_windows_per_column(width, length):
    rng = np.random.default_rng(width)
    text = rng.choice(np.uint8([0, 255]), 600 * width)
    weights = rng.integers(0, 3, len(text))
    weights[-length + 1 :] = 0
    keys = [(i % width, text[i : i + length].tobytes()) for i in range(len(text))]
    totals = Counter(key for key, weight in zip(keys, weights) for _ in range(weight))
    expected = [totals[key] if weight else 0 for key, weight in zip(keys, weights)]
    assert count_windows(text.reshape(-1, width), weights, length).tolist() == expected


def test_periodic_text_produces_few_segments():
    data = np.frombuffer(b"ab" * 100_000, np.uint8)
    chunks = list(find_segments(data, np.array([0, len(data)]), 400, 100))
    assert sum(len(chunk["core"]) for chunk in chunks) < 20
    assert (
        sum(chunk["windows"] @ chunk["copies"] for chunk in chunks) == len(data) - 399
    )


def test_handles_passages_near_length_threshold_and_edge_cases(spark):
    passage = generate_text("passage", 400).encode("ascii", "ignore").decode()
    rows = [
        (1, f"{generate_text(1, 99)}[{passage[:399]}]{generate_text(2, 99)}"),
        (2, f"({passage[:399]})"),
        (3, f"{generate_text(3, 99)}[{passage[400:800]}]{generate_text(4, 99)}"),
        (4, passage[400:800]),
        (5, f"{passage[800:1300]}#{generate_text(5, 80)}+{passage[800:1300]}"),
        (6, "x" * 400),
        (7, "y" * 401),
        (8, "abc" * 30_000 + generate_text(8, 10)),
        (9, passage[1300:1550]),
        (10, passage[1550:1800]),
        (11, passage[1300:1800]),
        (12, generate_text("long", 60_000)[50_000:140_000]),
        *make_edge_case_documents(),
    ]
    assert_extra_columns_preserved(check(spark, rows, 400))


@pytest.mark.parametrize("length, max_variants", [(2, 2000), (13, 2), (45, 2000)])
def test_finds_repeats_in_small_alphabet_texts(spark, length, max_variants):
    rng = random.Random(length)
    fragments = ["".join(rng.choices("ab\0", k=rng.randint(1, 25))) for _ in range(12)]
    rows = [
        (i, "".join(rng.choices(fragments, k=rng.randint(0, 30)))) for i in range(150)
    ]
    check(spark, rows, length, max_variants=max_variants)


def test_splitting_skewed_boilerplate_groups_preserves_results(spark):
    boilerplate = [
        generate_text("short", 30),
        generate_text("near", 52),
        generate_text("long", 120),
    ]
    rows = [
        (
            i,
            f"{generate_text(i, 70)} {boilerplate[i % 3]} {generate_text(i % 100 + 1000, 70)}",
        )
        for i in range(330)
    ]
    check(spark, rows, 400, max_variants=4)


def test_removal_respects_utf8_boundaries_and_preserves_nulls(spark):
    shared = "0123456789" + "abcdefghij"
    rows = [(1, f"xä{shared}öx"), (2, f"yŤ{shared}üy"), (3, None), (4, "other")]
    cleaned_df = remove_repeats(documents(spark, rows), 20)
    assert_rows(
        cleaned_df.select("doc_id", "text"),
        [(1, "xx"), (2, "yy"), (3, None), (4, "other")],
    )


def test_removes_repeats_meeting_byte_or_word_threshold(spark):
    short_words = " ".join(f"a{number:02d}" for number in range(51))
    few_words = " ".join(f"line{number:02d}" for number in range(49))
    long_word = "".join(f"x{number:03d}" for number in range(100))
    passages = list(enumerate([short_words, few_words, long_word]))
    rows = [
        (i, f"{delimiter}{passage}{delimiter}")
        for i, passage in passages
        for delimiter in "#+"
    ]
    cleaned_df = remove_repeats(
        documents(spark, [*rows, (3, None), (4, "")]), 400, min_words=50
    )
    expected = [
        (0, "##"),
        (0, "++"),
        *rows[2:4],
        (2, "##"),
        (2, "++"),
        (3, None),
        (4, ""),
    ]
    assert_rows(cleaned_df.select("doc_id", "text"), expected)


@pytest.mark.parametrize("length, max_variants", [(1, 2000), (7, 4), (51, 2000)])
def test_finds_both_word_level_and_byte_level_repeats(spark, length, max_variants):
    rng = random.Random(length)
    phrases = [
        rng.choices(["a", "A", "b", "é", "漢字"], k=rng.randint(1, 40))
        for _ in range(12)
    ]
    doc_words = [sum(rng.choices(phrases, k=rng.randint(0, 6)), []) for _ in range(60)]
    texts = [
        "".join(word + rng.choice([" ", "\r\n", "\t\v\f"]) for word in w)
        for w in doc_words
    ]
    periodic_rows = [
        (100, " x" * length),
        (101, " y" * (length + 1)),
        (102, "p q r " * 9000),
    ]
    rows = [*enumerate(texts), *periodic_rows, *make_edge_case_documents()]
    result_df = find_repeats(
        documents(spark, rows), 400, by_words=length, max_variants=max_variants
    )

    def get_removal_fields(row):
        return row.n_removed, tuple(map(tuple, row.spans)), bytes(row.kept)

    actual = [
        (
            row.doc_id,
            row.n_bytes,
            *get_removal_fields(row),
            *get_removal_fields(row.by_words),
        )
        for row in result_df.collect()
    ]
    expected = zip(brute_force(rows, 400), brute_force_by_words(rows, length))
    assert_rows(actual, [by_bytes + by_words for by_bytes, by_words in expected])
    assert_extra_columns_preserved(result_df)


def test_handles_empty_input(spark):
    check(spark, [], 400)
