"""Split batches of texts into dictionary-encoded words."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from tickloom.llm.arrays import (
    to_binary_array,
    flat_bytes,
    lengths_to_offsets,
    segment_sums,
)

WHITESPACE = b" \t\n\v\f\r"
# Every ASCII character that is neither a letter nor a digit.
NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words. ``ids[offsets[i]:offsets[i + 1]]`` are the ``vocabulary`` indices for text ``i``."""

    vocabulary: pa.StringArray
    ids: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def lower(self) -> "Words":
        lowercased = pc.utf8_lower(self.vocabulary).dictionary_encode()
        return Words(
            lowercased.dictionary, lowercased.indices.to_numpy()[self.ids], self.offsets
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each vocabulary entry, which identifies the word consistently across tasks."""
        entries = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxh3_64_intdigest, entries), np.uint64, len(entries))

    def total(self, values: pa.Array) -> np.ndarray:
        """Sum ``values``, given per vocabulary entry, over the words of each text."""
        return segment_sums(
            values.to_numpy(zero_copy_only=False)[self.ids], self.offsets
        )


def byte_mask(data: np.ndarray, byte_set: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes in ``data`` that occur in ``byte_set``."""
    return np.frombuffer(
        data.tobytes().translate(bytes(code in byte_set for code in range(256))), bool
    )


def split_words(texts: pa.Array, separators: bytes = WHITESPACE) -> Words:
    """Split each text into non-empty words on the ASCII ``separators``."""
    data, offsets = flat_bytes(texts)
    in_word = ~byte_mask(data, separators)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:])
    words = to_binary_array(
        data[in_word], lengths_to_offsets(ends + 1 - starts)
    ).dictionary_encode()
    vocabulary = words.dictionary.cast(pa.string())
    return Words(vocabulary, words.indices.to_numpy(), np.searchsorted(starts, offsets))


def split_terms(texts: pa.Array) -> Words:
    """Split each text into lowercase words on non-alphanumeric ASCII characters."""
    return split_words(texts, NON_ALPHANUMERIC).lower()
