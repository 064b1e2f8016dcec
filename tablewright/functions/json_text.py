"""RFC 8259 JSON validation for strings of any size."""

from __future__ import annotations

import uuid
from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablewright.columns import ColumnOrName, as_column

# Spark's parser limits nesting depth and the length of numbers and field names. Strings up to this
# length cannot exceed those limits.
_PARSER_SAFE_LENGTH = 1000

_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
_TOKEN = rf"({_STRING}|{_NUMBER}|true|false|null|[^ \t\r\n])"

# Pushdown automaton transitions: top of stack -> token type -> replacement stack symbols.
# Stack symbols: V = value, A/O = array/object start, a/o = rest of array/object, N = field name,
# C = colon. Token types: punctuation, s = string, v = any other scalar.
_GRAMMAR = {
    "V": {"s": "", "v": "", "[": "A", "{": "O"},
    "A": {"s": "a", "v": "a", "[": "Aa", "{": "Oa", "]": ""},
    "a": {",": "Va", "]": ""},
    "O": {"s": "C", "}": ""},
    "o": {",": "N", "}": ""},
    "N": {"s": "C"},
    "C": {":": "Vo"},
}


def is_json(text: ColumnOrName) -> Column:
    """Check whether ``text`` is exactly one JSON value, including scalars. Nulls stay null.

    Uses Spark's parser first. Long strings that it rejects fall back to a grammar check with no
    size limits.
    """
    text = as_column(text)
    is_valid_long_json = (F.length(text) > _PARSER_SAFE_LENGTH) & _matches_json_grammar(
        text
    )
    return F.when(text.isNotNull(), _parses_as_json(text) | is_valid_long_json)


def _parses_as_json(text: Column) -> Column:
    """Validate with Spark's parser, using a sentinel to detect trailing content it would ignore."""
    sentinel = uuid.uuid4().hex
    parsed = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{sentinel}"]')))
    return F.try_variant_get(parsed, "$[1]", "string").eqNullSafe(sentinel)


def _matches_json_grammar(text: Column) -> Column:
    transitions = (
        (state + token_type, symbols)
        for state, rules in _GRAMMAR.items()
        for token_type, symbols in rules.items()
    )
    transition_map = F.create_map(*map(F.lit, chain.from_iterable(transitions)))

    def consume_token(stack: Column, token: Column) -> Column:
        token_type = (
            F.when(token.isin(*"[]{},:"), token)
            .when(token.startswith('"') & (token != '"'), "s")
            .when((F.length(token) > 1) | token.between("0", "9"), "v")
        )
        replacement = F.try_element_at(
            transition_map, F.concat(stack.substr(1, 1), token_type)
        )
        return F.concat(replacement, F.substr(stack, F.lit(2)))

    tokens = F.regexp_extract_all(text, F.lit(_TOKEN))
    return F.aggregate(tokens, F.lit("V"), consume_token).eqNullSafe("")
