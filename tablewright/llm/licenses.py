"""Detect licenses by sentence matching, using native Spark functions and no shuffle.

Each text is split into sentences, and recognized sentences are mapped to IDs. Rules then map
sequences of IDs to licenses. For example, BSD-2-Clause is the BSD-3-Clause sequence without its
last sentence.
"""

from __future__ import annotations

import operator
import re
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.errors import ConfigError
from tablewright.llm.frames import normalize_text
from tablewright.llm.license_rules import (
    KEYWORDS,
    RULES,
    SENTENCE_PATTERNS,
    UNKNOWN_TERMS,
)
from tablewright.session import unique_name

UNKNOWN = "UNKNOWN"

# Sentences end at terminal punctuation (except in "v." or "ver.") or at a line without words.
_SENTENCE_END = r"[.!?](?<!\bv\.|\bver\.)\s|\n[ \t\r#*/;%-]*+\n"
_SPDX_TAG = r"spdx-license-identifier:.*"
_PUNCTUATION = r"(?:[^\p{L}\p{N}.]|(?<![0-9])\.|\.(?![0-9]))++"


def scan_licenses(
    docs: DataFrame,
    sentences: Mapping[str, str] = SENTENCE_PATTERNS,
    rules: Sequence[tuple[str, str]] = RULES,
    keywords: Sequence[str] | None = None,
    *,
    text: str = "text",
) -> DataFrame:
    """Detect the licenses declared in each document and add the following columns.

    - ``license_sentences``: the IDs of its license sentences, in text order.
    - ``licenses``: the distinct names of the matching rules, in ``rules`` order.
    - ``license``: the first of these, or null.
    - ``license_unknown``: whether any license sentence was not matched by a rule.

    A rule consumes the sentences it matches, so earlier rules take precedence. Sentences may span
    lines or appear in code comments, and unrelated text between them is ignored. Null and empty
    texts have no licenses. Each row is processed independently.

    ``keywords`` is a prefilter for speed: sentences with no keyword are skipped, so any text that
    matches a pattern must contain one. It defaults to ``KEYWORDS`` for the default ``sentences``.
    Without keywords, every sentence is checked. See ``license_rules`` for the format of
    ``sentences``, ``rules`` and ``keywords``.
    """
    unknown_ids = {name for _, ids in rules for name in ids.split()} - {
        *sentences,
        UNKNOWN,
    }
    if unknown_ids or not all(re.fullmatch(r"\w+", name) for name in sentences):
        raise ConfigError(
            f"rules need known, one-word sentence identifiers; unknown: {unknown_ids}"
        )
    if keywords is None:
        keywords = KEYWORDS if sentences == SENTENCE_PATTERNS else ()
    ids_col = unique_name("found")
    result_col = unique_name("rest")
    license_names = F.lit([name for name, _ in rules])
    rule_ids = F.sort_array(
        F.regexp_extract_all(result_col, F.lit("#([0-9]+)")).cast("array<int>")
    )
    licenses = F.array_distinct(
        F.transform(rule_ids, lambda rule_id: license_names[rule_id])
    )
    return (
        docs.withColumn(
            ids_col, _extract_sentence_ids(normalize_text(text), sentences, keywords)
        )
        .withColumn(result_col, _apply_rules(F.col(ids_col), rules))
        .withColumns(
            {
                "license": F.get(licenses, 0),
                "licenses": licenses,
                "license_unknown": F.col(result_col).contains("<"),
                "license_sentences": F.col(ids_col),
            }
        )
        .drop(ids_col, result_col)
    )


def _extract_sentence_ids(
    text: Column, patterns: Mapping[str, str], keywords: Sequence[str]
) -> Column:
    # Before normalization, word separators vary, so prefilter on each keyword's longest word.
    prefilter = _contains_any({max(keyword.split(), key=len) for keyword in keywords})

    def classify_sentence(sentence: Column) -> Column:
        positions = [
            F.struct(
                F.regexp_instr(sentence, F.lit(pattern)).alias("at"),
                F.lit(name).alias("id"),
            )
            for name, pattern in patterns.items()
        ]
        matched_ids = F.sort_array(
            F.filter(F.array(*positions), lambda pos: pos["at"] > 0)
        )["id"]
        fallback_id = F.when(sentence.rlike(UNKNOWN_TERMS), UNKNOWN)
        return F.coalesce(
            F.regexp_substr(F.array_join(matched_ids, " "), F.lit(".+")), fallback_id
        )

    lowercased = F.replace(F.lower(text), F.lit("licence"), F.lit("license"))
    texts = F.filter(F.array(lowercased), prefilter)
    sentences = F.flatten(F.transform(texts, _split_sentences))
    normalized = F.transform(F.filter(sentences, prefilter), _normalize_sentence)
    sentence_ids = F.transform(
        F.filter(normalized, _contains_any(keywords)), classify_sentence
    )
    return F.regexp_extract_all(F.array_join(sentence_ids, " "), F.lit(r"(\w+)"))


def _contains_any(words: Iterable[str]) -> Callable[[Column], Column]:
    """Build a predicate for text containing any of ``words``. If empty, all text matches."""
    return lambda text: reduce(operator.or_, map(text.contains, sorted(words) or [""]))


def _split_sentences(text: Column) -> Column:
    return F.split(F.regexp_replace(text, _SPDX_TAG, "$0. "), _SENTENCE_END)


def _normalize_sentence(sentence: Column) -> Column:
    return F.trim(F.regexp_replace(sentence, _PUNCTUATION, " "))


def _apply_rules(sentence_ids: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """Encode the IDs as ``<A><B>`` and replace each rule match with ``#`` and the rule's index."""
    replacements = [
        F.struct(
            F.lit("".join(f"<{name}>" for name in ids.split())), F.lit(f"#{rule_id}")
        )
        for rule_id, (_, ids) in enumerate(rules)
    ]
    encoded = F.concat(F.lit("<"), F.array_join(sentence_ids, "><"), F.lit(">"))
    rewritten = F.aggregate(
        F.array(*replacements),
        encoded,
        lambda acc, x: F.replace(acc, x["col1"], x["col2"]),
    )
    return F.when(F.size(sentence_ids) > 0, rewritten).otherwise("")
