"""Word tokenization by splitting on ASCII whitespace."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tablewright.llm.arrays import lengths_to_offsets


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded words for a batch of texts, with ASCII letters lowercased.

    Text ``i`` is ``vocabulary[numbers[offsets[i]:offsets[i + 1]]]``, so per-word values only need
    to be computed once for each distinct word in the batch.
    """

    vocabulary: pa.Array
    numbers: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts))
        word_lists = pc.ascii_split_whitespace(
            pc.if_else(pc.equal(trimmed, ""), None, trimmed)
        )
        words = word_lists.flatten().cast(pa.binary()).dictionary_encode()
        lengths = pc.list_value_length(word_lists).fill_null(0).to_numpy()
        return cls(
            words.dictionary, words.indices.to_numpy(), lengths_to_offsets(lengths)
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word in the vocabulary."""
        words = self.vocabulary.to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def word_bounds(text_bytes: np.ndarray) -> np.ndarray:
    """Return the start and exclusive end byte offsets of each word in a single text."""
    is_space = (text_bytes == 0x20) | ((text_bytes >= 0x09) & (text_bytes <= 0x0D))
    return np.flatnonzero(np.diff(is_space, prepend=True, append=True)).reshape(-1, 2)
