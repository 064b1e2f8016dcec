"""Batch tokenization of text into token ids with the ``tokenizers`` library."""

from __future__ import annotations

import json
import os
import string
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers

from tablewright.errors import ConfigError
from tablewright.llm.arrays import (
    Batches,
    lengths_to_offsets,
    pack_bytes,
    concat_ranges,
    sized_batches,
    unpack_bytes,
)

TOKEN_ID_DTYPE = np.dtype("<u4")

_MAX_KNOWN_PIECES = 1_000_000
_PIECES_PER_CALL = 512
# Possible UTF-8 lead bytes of a Unicode whitespace character.
_WHITESPACE_LEAD_BYTES = b"\t\n\v\f\r\x1c\x1d\x1e\x1f \xc2\xe1\xe2\xe3"


def load_encoder(name: str, end_id: int, folder: str | None = None) -> Encoder:
    """Load a tokenizer file from ``folder`` (default ``$TOKENIZER_DIR``) or an absolute path.

    The file only needs to exist on the driver.
    """
    if not 0 <= end_id < 2**32:
        raise ConfigError(f"the end id must fit 32 unsigned bits, but is {end_id}")
    path = Path(folder or os.environ.get("TOKENIZER_DIR", "."), name)
    return Encoder(path.read_text(encoding="utf-8"), end_id)


@dataclass(frozen=True)
class Encoder:
    """A tokenizer's JSON definition and the end-of-document token id appended to every text.

    No other special tokens are added, and any padding or truncation in the definition is ignored.
    """

    definition: str = field(repr=False)
    end_id: int

    def largest_id(self) -> int:
        return max(self.end_id, *self._tokenizer().get_vocab().values())

    def encode(
        self, batches: Batches
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        """Tokenize the ``text`` column in small batches, yielding ``(batch, ids, offsets)``."""
        encode_texts = None
        for batch in sized_batches(batches, "text"):
            encode_texts = encode_texts or self._text_encoder()
            ids, offsets = encode_texts(batch["text"])
            yield batch, np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
                len(offsets)
            )

    def _tokenizer(self) -> tokenizers.Tokenizer:
        tokenizer = tokenizers.Tokenizer.from_str(self.definition)
        tokenizer.no_padding()
        tokenizer.no_truncation()
        return tokenizer

    def _text_encoder(self) -> _FullTextEncoder | _DeduplicatingEncoder:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder_cls = (
            _DeduplicatingEncoder
            if _splits_like_gpt2(json.loads(self.definition))
            else _FullTextEncoder
        )
        return encoder_cls(self._tokenizer())


@dataclass
class _FullTextEncoder:
    """Passes each text to the tokenizer without pre-splitting or caching."""

    tokenizer: tokenizers.Tokenizer

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encodings = (
            self.tokenizer.encode(t, add_special_tokens=False)
            for t in texts.to_pylist()
        )
        ids_per_text = [
            np.array(encoding.ids, TOKEN_ID_DTYPE) for encoding in encodings
        ]
        return np.concatenate(ids_per_text), lengths_to_offsets(
            list(map(len, ids_per_text))
        )


class _DeduplicatingEncoder:
    """Splits texts at pre-tokenizer boundaries and caches the token ids of each distinct piece.

    Produces the same ids as encoding the full texts, but much faster because most words repeat.
    """

    def __init__(self, tokenizer: tokenizers.Tokenizer):
        self.tokenizer = tokenizer
        vocabulary = tokenizer.get_vocab()
        self.token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self.added_starts = b""
        for token_id, token in tokenizer.get_added_tokens_decoder().items():
            self.token_bytes[token_id] = len(token.content.encode())
            self.added_starts += token.content.encode()[:1]
        self._forget()

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if len(self.known) > _MAX_KNOWN_PIECES or len(self.ids) > 8 * _MAX_KNOWN_PIECES:
            self._forget()
        data, text_offsets = unpack_bytes(texts)
        is_split_point = _find_safe_split_points(data, self.added_starts)
        is_split_point[text_offsets] = True
        split_points = np.flatnonzero(is_split_point)
        pieces = pa.concat_arrays(
            [self.known, pack_bytes(data, split_points)]
        ).dictionary_encode()
        piece_indices = pieces.indices.to_numpy()[len(self.known) :]
        self._learn(pieces.dictionary)
        lengths = np.diff(self.offsets)[piece_indices]
        ids = self.ids[concat_ranges(self.offsets[piece_indices], lengths)]
        return (
            ids,
            lengths_to_offsets(lengths)[np.searchsorted(split_points, text_offsets)],
        )

    def _forget(self) -> None:
        self.known = pa.array([], pa.binary())
        self.ids, self.offsets = np.empty(0, TOKEN_ID_DTYPE), np.zeros(1, np.int64)

    def _learn(self, pieces: pa.Array) -> None:
        """Encode and cache the new pieces. ``pieces`` must start with those already cached."""
        new_pieces = pieces[len(self.known) :]
        piece_texts = (
            new_pieces.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
        )
        id_chunks = (
            self.tokenizer.encode_batch_fast(
                [piece_texts[start : start + _PIECES_PER_CALL]],
                is_pretokenized=True,
                add_special_tokens=False,
            )[0].ids
            for start in range(0, len(piece_texts), _PIECES_PER_CALL)
        )
        ids = np.fromiter(chain.from_iterable(id_chunks), TOKEN_ID_DTYPE)
        byte_ends = np.cumsum(pc.binary_length(new_pieces).to_numpy())
        token_ends = np.searchsorted(
            np.cumsum(self.token_bytes[ids]), byte_ends, side="right"
        )
        self.offsets = np.concatenate([self.offsets, len(self.ids) + token_ends])
        self.known, self.ids = pieces, np.concatenate([self.ids, ids])


def _find_safe_split_points(data: np.ndarray, added_lead_bytes: bytes) -> np.ndarray:
    """Return a mask of byte offsets where the GPT-2 regex splits regardless of surrounding text.

    These are before a word's leading space, and between a letter and a comma, period or newline.
    """

    def match_bytes(byte_values: bytes) -> np.ndarray:
        lookup_table = bytes(byte in byte_values for byte in range(256))
        return np.frombuffer(data.tobytes().translate(lookup_table), bool)

    mask = np.zeros(len(data) + 1, bool)
    mask[:-2] = (data[:-1] == ord(" ")) & ~match_bytes(
        _WHITESPACE_LEAD_BYTES + added_lead_bytes
    )[1:]
    mask[1:-1] |= (
        match_bytes(string.ascii_letters.encode())[:-1] & match_bytes(b",.\n")[1:]
    )
    return mask


def _splits_like_gpt2(definition: dict) -> bool:
    """Return whether tokens reproduce the text byte for byte and never span a safe split point."""
    model = definition["model"]
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    return (
        not definition.get("normalizer")
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and model.get("type") == "BPE"
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and model["vocab"].keys() >= set(tokenizers.pre_tokenizers.ByteLevel.alphabet())
        and not any(
            any(map(token.get, ("lstrip", "rstrip", "single_word")))
            or set(token["content"]) & set(" ,.\n")
            for token in definition.get("added_tokens", ())
        )
    )
