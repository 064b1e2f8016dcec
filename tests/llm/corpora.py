"""Synthetic test documents and vectors, and shared reference implementations."""

import random
import re
import string

from pyspark.sql import functions as F

from tablewright.session import create_report_df

# Extra columns whose names collide with the operators' internal ones. They must be preserved.
CONFLICTING_COLUMNS = (
    "key",
    "row",
    "node",
    "group",
    "id",
    "bytes",
    "words",
    "rate",
    "tile",
    "a.b",
)

_LOWER_ASCII = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(seed, n_words):
    """Generate text from random, mostly distinct words."""
    rng = random.Random(seed)
    words = (rng.choices("aeioulmnrstüé", k=rng.randint(2, 8)) for _ in range(n_words))
    return " ".join(map("".join, words))


def make_edge_case_documents():
    """Return (id, text) rows with nulls, blanks, duplicates, special characters and a long text."""
    return [
        (900, None),
        (901, ""),
        (902, " \t\n\v\f\r"),
        (None, generate_text("no id", 30)),
        (None, None),
        (903, generate_text("twice", 90)),
        (903, generate_text("twice", 90)),
        (904, generate_text("one id", 20)),
        (904, generate_text("two texts", 20)),
        (-(2**63), "One"),
        (
            2**63 - 1,
            "ÄÖ nul\0 \x1c no\u00a0break\u2003 😀 漢字 it's  <|endoftext|>\n\n end ",
        ),
        (905, generate_text("long", 60_000)),
    ]


def documents(spark, rows, schema="doc_id BIGINT, text STRING", partitions=3):
    """Build a repartitioned DataFrame from ``rows``, with the ``CONFLICTING_COLUMNS`` added."""
    df = create_report_df(spark, rows, schema).repartition(partitions)
    return df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})


def assert_extra_columns_preserved(result_df):
    extras_df = result_df.select(
        *(f"`{name}`" for name in CONFLICTING_COLUMNS)
    ).distinct()
    assert [tuple(row) for row in extras_df.collect()] == [CONFLICTING_COLUMNS]


def split_into_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER_ASCII))


def reference_connected_components(ids, edges):
    """Return the minimum ID in each node's component. ``edges`` are index pairs into ``ids``."""
    components = [{node} for node in range(len(ids))]
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            for node in components[dst]:
                components[node] = components[src]
    return [
        min((ids[i] for i in nodes if ids[i] is not None), default=None)
        for nodes in components
    ]
