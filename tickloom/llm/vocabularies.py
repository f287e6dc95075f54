"""Tokenizers that expose the bytes of each token, so that their encodings can be aligned.

Both implementations expect texts with a leading space and treat special-token strings as plain text.
"""

import json
from collections.abc import Callable, Iterable
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from tickloom.llm.pieces import (
    CHARACTER_MAP,
    REMOVE_EXTRA_SPACES,
    normalizer_settings,
    without_dummy_prefix,
)
from tickloom.llm.text_encoder import TextEncoder, WordEncoder

# Each worker holds two tokenizers, so use a smaller word cache than for a standalone tokenizer.
_WORD_CACHE_SIZE = 400_000
_SPACE_SYMBOL = "▁"


class ByteLevelVocabulary(TextEncoder):
    """Encoder for a byte-level ``tokenizers`` definition. ``entries`` maps each token id to its bytes."""

    def __init__(self, definition: bytes):
        config = json.loads(definition)
        config["added_tokens"] = [
            token for token in config["added_tokens"] if not token["special"]
        ]
        super().__init__(json.dumps(config), _WORD_CACHE_SIZE)
        alphabet = _byte_alphabet()
        entries = [b""] * (self.largest_id + 1)
        for entry, token_id in self._tokenizer.get_vocab(
            with_added_tokens=False
        ).items():
            entries[token_id] = b"".join(
                alphabet.get(symbol) or symbol.encode() for symbol in entry
            )
        for token_id, token in self._tokenizer.get_added_tokens_decoder().items():
            entries[token_id] = token.content.encode()
        self.entries = pa.array(entries, pa.binary())


class SentencePieceVocabulary(WordEncoder):
    """SentencePiece encoder. ``entries`` maps each token id to its bytes (empty for control and unknown pieces).

    A text's leading space replaces the model's dummy prefix. No piece can span a character boundary whose
    adjacent byte pair never occurs in the vocabulary, so texts are split at those boundaries, unless the model
    normalizes characters or whitespace.
    """

    def __init__(self, model: bytes):
        super().__init__(_WORD_CACHE_SIZE)
        self._processor = SentencePieceProcessor(
            model_proto=without_dummy_prefix(model)
        )
        entries = [self._bytes_of(token_id) for token_id in range(len(self._processor))]
        self.entries = pa.array(entries, pa.binary())
        settings = normalizer_settings(model)
        self._apart = np.full(
            (256, 256),
            not settings.get(CHARACTER_MAP)
            and not settings.get(REMOVE_EXTRA_SPACES, 1),
        )
        self._apart[:, 0x80:0xC0] = False
        for pair in {pair for entry in entries for pair in zip(entry, entry[1:])}:
            self._apart[pair] = False

    def _bytes_of(self, token_id: int) -> bytes:
        piece = self._processor.id_to_piece(token_id)
        if self._processor.is_byte(token_id):
            return bytes.fromhex(piece[3:5])
        if self._processor.is_control(token_id) or self._processor.is_unknown(token_id):
            return b""
        return piece.replace(_SPACE_SYMBOL, " ").encode()

    def _may_cut(self, data: np.ndarray) -> np.ndarray:
        return self._apart[data[:-1], data[1:]]

    def _encode_words(self, words: list[str]) -> Iterable[list[int]]:
        return self._processor.encode(words, num_threads=1)


TokenVocabulary = ByteLevelVocabulary | SentencePieceVocabulary


def make_tokenizer_loader(tokenizer_file: str) -> Callable[[], TokenVocabulary]:
    """Return a serializable tokenizer factory: byte-level for a ``.json`` file, otherwise SentencePiece."""
    path = Path(tokenizer_file)
    return partial(
        ByteLevelVocabulary if path.suffix == ".json" else SentencePieceVocabulary,
        path.read_bytes(),
    )


def _byte_alphabet() -> dict[str, bytes]:
    """Return the character-to-byte mapping used by byte-level BPE.

    Visible Latin-1 characters map to their own byte; characters from U+0100 map to the remaining bytes in order.
    """
    visible_bytes = [
        code for code in range(256) if chr(code).isprintable() and code != 0x20
    ]
    remapped_bytes = [code for code in range(256) if code not in visible_bytes]
    codepoint_to_byte = {
        **{code: code for code in visible_bytes},
        **dict(enumerate(remapped_bytes, 256)),
    }
    return {
        chr(codepoint): bytes([code]) for codepoint, code in codepoint_to_byte.items()
    }
