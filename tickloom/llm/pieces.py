"""SentencePiece encoding and decoding, with each piece mapped to its span in the original text.

Texts are normalised here to track alignment; the library only segments the normalised text.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from io import BytesIO
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from sentencepiece import SentencePieceProcessor

from tickloom.llm.arrays import (
    to_binary_array,
    flat_bytes,
    flatten_lists,
    to_list_array,
    lengths_to_offsets,
)
from tickloom.llm.batches import Columns, annotate, cache_per_worker
from tickloom.llm.normalizer import CharacterMap, Normalizer

# Protobuf field numbers in the model file, one line per message: model, piece, trainer spec, normaliser spec.
PIECE, TRAINER, NORMALIZER, SELF_TEST = 1, 2, 3, 4
PIECE_TEXT, PIECE_TYPE = 1, 3
SPACE_AS_SUFFIX = 24
CHARACTER_MAP = 2
ADD_DUMMY_PREFIX = 3
REMOVE_EXTRA_SPACES = 4
ESCAPE_SPACES = 5
# Piece type for user-defined symbols, which are neither normalised nor split.
USER_DEFINED = 4
# Serialised normaliser spec with an empty character map and all three flags disabled.
NO_NORMALIZER = bytes([0x1A, 8, 0x12, 0, 0x18, 0, 0x20, 0, 0x28, 0])
# Serialised normaliser spec that only disables the dummy prefix, overriding any earlier value.
NO_DUMMY_PREFIX = bytes([0x1A, 2, 0x18, 0])


def encode(docs: DataFrame, model_file: str, round_trip: bool = False) -> DataFrame:
    """Add each text's SentencePiece ``ids`` and their ``starts`` and ``ends`` offsets to ``docs``.

    Piece ``i`` covers UTF-8 bytes ``starts[i]:ends[i]`` of the text. When one character produces several
    pieces, the last gets its span and the others get empty spans, as does the dummy space. Null or empty
    texts have no pieces. No BOS or EOS id is added. Rows are encoded independently, so document ids may be
    null or duplicated; existing columns with output names are overwritten. ``round_trip`` also adds the output
    of ``decode``, avoiding a second Python worker per task. Empty input gives empty output. Long texts are
    encoded whole, using about 55 times their size in memory.
    """
    get_model = _shared_model(docs.sparkSession, model_file)

    def encode_chunk(texts: pa.Array) -> Columns:
        encoded = get_model().encode(texts)
        return encoded | get_model().decode(encoded["ids"]) if round_trip else encoded

    schema = "ids array<int>, starts array<int>, ends array<int>"
    return annotate(
        docs,
        encode_chunk,
        f"{schema}, decoded string" if round_trip else schema,
        chunk_bytes=1 << 19,
    )


def decode(encoded: DataFrame, model_file: str) -> DataFrame:
    """Decode ``ids`` into a new ``decoded`` column. Null or empty ``ids`` decode to an empty string."""
    get_model = _shared_model(encoded.sparkSession, model_file)
    return annotate(
        encoded, lambda ids: get_model().decode(ids), "decoded string", column="ids"
    )


class PieceModel:
    """A SentencePiece model with separate normalisation and segmentation steps."""

    def __init__(self, model_proto: bytes):
        fields = list(_fields(model_proto))
        trainer_spec, norm_spec = (
            {
                key: value
                for key, value, _ in _fields(
                    b"".join(body for key, body, _ in fields if key == spec_field)
                )
            }
            for spec_field in (TRAINER, NORMALIZER)
        )
        symbols = _parse_user_symbols(body for key, body, _ in fields if key == PIECE)
        self._normalizer = Normalizer(
            characters=(
                CharacterMap(norm_spec[CHARACTER_MAP], symbols)
                if norm_spec.get(CHARACTER_MAP)
                else None
            ),
            add_dummy_space=bool(norm_spec.get(ADD_DUMMY_PREFIX, 1)),
            remove_extra_spaces=bool(norm_spec.get(REMOVE_EXTRA_SPACES, 1)),
            escape_spaces=bool(norm_spec.get(ESCAPE_SPACES, 1)),
            space_as_suffix=bool(trainer_spec.get(SPACE_AS_SUFFIX, 0)),
        )
        stripped_proto = b"".join(
            raw for key, _, raw in fields if key not in (NORMALIZER, SELF_TEST)
        )
        self._segmenter = SentencePieceProcessor(
            model_proto=stripped_proto + NO_NORMALIZER
        )
        self._decoder = sp = SentencePieceProcessor(model_proto=model_proto)
        self._widths = np.array(
            [
                1 if sp.is_byte(piece_id) else len(sp.id_to_piece(piece_id).encode())
                for piece_id in range(len(sp))
            ]
        )

    def encode(self, texts: pa.Array) -> Columns:
        data, offsets = flat_bytes(texts)
        aligned, text_ends = self._normalizer.normalize(data, offsets)
        segmented = map(
            self._segment,
            to_binary_array(aligned.data, aligned.offsets)
            .cast(pa.string())
            .to_pylist(),
        )
        ids, widths = zip(*segmented, strict=True)
        counts = np.array([len(seq) for seq in ids])
        list_offsets = lengths_to_offsets(counts)
        text_starts = offsets[:-1].astype(np.int32).repeat(counts)
        starts = aligned.sources[lengths_to_offsets(np.concatenate(widths))[:-1]]
        ends = np.roll(starts, -1)
        ends[list_offsets[1:][counts > 0] - 1] = text_ends[counts > 0]
        columns = {
            "ids": np.concatenate(ids),
            "starts": starts - text_starts,
            "ends": ends - text_starts,
        }
        return {
            name: to_list_array(values, list_offsets)
            for name, values in columns.items()
        }

    def decode(self, ids: pa.ListArray) -> Columns:
        values, offsets = flatten_lists(ids)
        return {
            "decoded": [
                self._decoder.decode(seq) if len(seq) else ""
                for seq in np.split(values, offsets[1:-1])
            ]
        }

    def _segment(self, normalized: str) -> tuple[np.ndarray, np.ndarray]:
        """Return piece ids and byte widths. Unknown pieces have no fixed width, so their text is measured."""
        ids = np.array(self._segmenter.encode(normalized), np.int32)
        if self._segmenter.unk_id() in ids:
            return ids, np.array(
                [
                    len(piece.encode())
                    for piece in self._segmenter.encode_as_pieces(normalized)
                ]
            )
        return ids, self._widths[ids]


def normalizer_settings(model_proto: bytes) -> dict[int, int | bytes]:
    """Return the normaliser spec of a serialised model, keyed by field number."""
    spec_bytes = b"".join(
        body for key, body, _ in _fields(model_proto) if key == NORMALIZER
    )
    return {key: value for key, value, _ in _fields(spec_bytes)}


def without_dummy_prefix(model_proto: bytes) -> bytes:
    """Return a copy of the serialised model that does not prepend a dummy space."""
    return (
        b"".join(raw for key, _, raw in _fields(model_proto) if key != SELF_TEST)
        + NO_DUMMY_PREFIX
    )


def _shared_model(spark: SparkSession, model_file: str) -> Callable[[], PieceModel]:
    return cache_per_worker(spark, partial(PieceModel, Path(model_file).read_bytes()))


def _parse_user_symbols(pieces: Iterable[bytes]) -> Iterator[bytes]:
    for piece in pieces:
        fields = {key: value for key, value, _ in _fields(piece)}
        if fields.get(PIECE_TYPE) == USER_DEFINED:
            yield fields[PIECE_TEXT]


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes, bytes]]:
    """Yield the field number, value and raw bytes of each field in a protobuf message."""
    stream = BytesIO(message)
    while (start := stream.tell()) < len(message):
        field_number, wire_type = divmod(_read_varint(stream), 8)
        if wire_type == 0:
            value = _read_varint(stream)
        else:
            value = stream.read(
                _read_varint(stream) if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            )
        yield field_number, value, message[start : stream.tell()]


def _read_varint(stream: BytesIO) -> int:
    (byte,) = stream.read(1)
    return byte if byte < 0x80 else byte & 0x7F | _read_varint(stream) << 7
