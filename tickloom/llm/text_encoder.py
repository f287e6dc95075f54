"""Subword encoding that runs the tokenizer once per distinct word rather than once per occurrence."""

import json
import os
import string
from abc import ABC, abstractmethod
from array import array
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tickloom.llm.arrays import to_binary_array, flat_bytes
from tickloom.llm.words import WHITESPACE, byte_mask

# Token ids are cached for the first CAPACITY short words; frequent words tend to appear early.
CAPACITY, LONGEST_KEPT = 1_300_000, 32
WORDS_PER_CALL = 4096
ALPHANUMERIC = (string.ascii_letters + string.digits).encode()


class WordEncoder(ABC):
    """Splits texts at boundaries that no token can span, and encodes each distinct piece once."""

    def __init__(self, cache_size: int):
        self._capacity = cache_size
        self._known: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the per-text offsets."""
        data, offsets = flat_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._may_cut(data)
        is_boundary[offsets] = True
        bounds = np.flatnonzero(is_boundary)
        words = to_binary_array(data, bounds).dictionary_encode()
        packed = self._packed_ids(
            words.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        token_ids, starts = flat_bytes(
            pa.array(packed, pa.large_binary()).take(words.indices)
        )
        return token_ids.view(np.int32), starts[np.searchsorted(bounds, offsets)] // 4

    @abstractmethod
    def _may_cut(self, data: np.ndarray) -> np.ndarray:
        """Return, for each byte except the first, whether splitting before it leaves the encoding unchanged."""

    @abstractmethod
    def _encode_words(self, words: list[str]) -> Iterable[list[int]]:
        """Return the token ids of each word."""

    def _packed_ids(self, words: list[bytes]) -> list[bytes]:
        packed = list(map(self._known.get, words))
        cache_misses = [i for i, token_ids in enumerate(packed) if token_ids is None]
        for start in range(0, len(cache_misses), WORDS_PER_CALL):
            batch_indices = cache_misses[start : start + WORDS_PER_CALL]
            for i, token_ids in zip(
                batch_indices,
                self._encode_words([words[i].decode() for i in batch_indices]),
            ):
                packed[i] = array("i", token_ids).tobytes()
            if len(self._known) < self._capacity:
                self._known.update(
                    (words[i], packed[i])
                    for i in batch_indices
                    if len(words[i]) <= LONGEST_KEPT
                )
        return packed


class TextEncoder(WordEncoder):
    """Encodes text using a ``tokenizers`` JSON definition, without special tokens, padding or truncation.

    The plain byte-level pre-tokenizer always splits where whitespace or punctuation follows a letter or
    digit, where whitespace follows punctuation, and after a single line break. Texts can therefore be split
    at those points and their words encoded independently. Any other tokenizer receives the texts unsplit.
    """

    def __init__(self, tokenizer_json: str, cache_size: int = CAPACITY):
        super().__init__(cache_size)
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        config = json.loads(tokenizer_json)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self.largest_id = max(self._tokenizer.get_vocab().values())
        pre_tokenizer = config["pre_tokenizer"] or {}
        added_tokens = config["added_tokens"]
        is_plain_byte_level = (
            config["normalizer"] is None
            and pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer["add_prefix_space"]
            and not any(token["lstrip"] or token["rstrip"] for token in added_tokens)
        )
        delimiters = set(string.whitespace + string.punctuation).difference(
            *(token["content"] for token in added_tokens)
        )
        self._breaks = "".join(delimiters).encode() if is_plain_byte_level else b""

    def _may_cut(self, data: np.ndarray) -> np.ndarray:
        is_alnum = _letter_end_mask(data)
        is_space = byte_mask(data, WHITESPACE)
        is_delimiter = byte_mask(data, self._breaks)
        is_punctuation = byte_mask(data, string.punctuation.encode())
        can_split = is_delimiter[1:] & (
            is_alnum[:-1] | is_punctuation[:-1] & is_space[1:]
        )
        can_split[1:] |= can_split[:-1] & (data[1:-1] == ord("\n")) & is_alnum[2:]
        return can_split

    def _encode_words(self, words: list[str]) -> Iterable[list[int]]:
        return (
            encoded.ids
            for encoded in self._tokenizer.encode_batch_fast(
                words, add_special_tokens=False
            )
        )


def _letter_end_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII letters and digits, and the last bytes of Latin letters from U+00C0 to U+027F."""
    mask = byte_mask(data, ALPHANUMERIC).copy()
    lead_bytes = data[:-1]
    is_times_or_divide = (lead_bytes == 0xC3) & (data[1:] & 0xDF == 0x97)
    mask[1:] |= (lead_bytes >= 0xC3) & (lead_bytes <= 0xC9) & ~is_times_or_divide
    return mask
