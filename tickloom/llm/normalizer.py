"""SentencePiece text normalisation that tracks the source offset of every normalised byte."""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

from tickloom.llm.arrays import lengths_to_offsets, offsets_to_segment_ids, ranges

SPACE = 0x20
SPACE_SYMBOL = np.frombuffer("▁".encode(), np.uint8)


@dataclass(frozen=True)
class Aligned:
    """Texts stored as flat ``data`` with ``offsets``; ``sources`` maps each byte to its original start offset."""

    data: np.ndarray
    offsets: np.ndarray
    sources: np.ndarray

    def repeat(self, repeats: np.ndarray) -> "Aligned":
        """Repeat each byte by its count in ``repeats``. A count of zero drops the byte."""
        return Aligned(
            self.data.repeat(repeats),
            lengths_to_offsets(repeats)[self.offsets],
            self.sources.repeat(repeats),
        )

    def room(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of bytes from each position to the end of its text."""
        return (
            self.offsets[np.searchsorted(self.offsets, positions, "right")] - positions
        )

    def find(self, pattern: bytes) -> np.ndarray:
        """Return every position where ``pattern`` occurs without crossing a text boundary."""
        positions = np.flatnonzero(self.data == pattern[0])
        positions = positions[self.room(positions) >= len(pattern)]
        for shift, byte in enumerate(pattern):
            positions = positions[self.data[positions + shift] == byte]
        return positions

    def insert_spaces(
        self, mask: np.ndarray, positions: np.ndarray, sources: np.ndarray
    ) -> "Aligned":
        """Insert a space into each text selected by ``mask``, with the given position and source offset."""
        data = np.insert(self.data, positions[mask], SPACE)
        return Aligned(
            data,
            self.offsets + lengths_to_offsets(mask),
            np.insert(self.sources, positions[mask], sources[mask]),
        )


class CharacterMap:
    """A compiled character map: a double-array trie over bytes, whose values point to replacements.

    The model's user-defined ``symbols`` take precedence over all rules and are left unchanged.
    """

    def __init__(self, compiled: bytes, symbols: Iterable[bytes] = ()):
        trie_end = 4 + int.from_bytes(compiled[:4], "little")
        self._units = units = np.frombuffer(compiled[4:trie_end], "<u4").astype(
            np.int64
        )
        self._children = np.arange(len(units)) ^ (units >> 10 << ((units & 0x200) >> 6))
        replacements = bytearray(compiled[trie_end:])
        self._symbols = {}
        for symbol in sorted(symbols, key=len):
            self._symbols[symbol] = len(replacements)
            replacements += symbol + b"\0"
        self._replacements = np.frombuffer(replacements, np.uint8)
        self._terminators = np.flatnonzero(self._replacements == 0)

    def apply(self, texts: Aligned) -> tuple[Aligned, np.ndarray]:
        """Apply longest-prefix replacements from left to right. Return the result and the positions of deletions."""
        match_lengths, values = self._longest_matches(texts)
        for symbol, value in self._symbols.items():
            positions = texts.find(symbol)
            match_lengths[positions], values[positions] = len(symbol), value
        starts = _drop_overlapping_matches(np.flatnonzero(match_lengths), match_lengths)
        values = values[starts]
        lengths = self._terminators[np.searchsorted(self._terminators, values)] - values
        repeats = np.ones(len(texts.data), np.int64)
        repeats[ranges(starts, match_lengths[starts])] = 0
        repeats[starts] = lengths
        result = texts.repeat(repeats)
        result.data[ranges(lengths_to_offsets(repeats)[starts], lengths)] = (
            self._replacements[ranges(values, lengths)]
        )
        return result, starts[lengths == 0]

    def _longest_matches(self, texts: Aligned) -> tuple[np.ndarray, np.ndarray]:
        """Return the length and value of the longest match at each byte, using a vectorised trie traversal."""
        match_lengths, values = np.zeros((2, len(texts.data)), np.int32)
        starts = np.flatnonzero(texts.data & 0xC0 != 0x80)
        remaining = texts.room(starts)
        nodes, depth = np.zeros(len(starts), np.int64), 0
        while len(starts):
            labels = texts.data[starts + depth]
            depth = depth + 1
            nodes = self._children[nodes] ^ labels
            active = self._units[nodes] & 0x800000FF == labels
            has_leaf = active & (self._units[nodes] & 0x100 > 0)
            match_lengths[starts[has_leaf]] = depth
            values[starts[has_leaf]] = (
                self._units[self._children[nodes[has_leaf]]] & 0x7FFFFFFF
            )
            active &= remaining > depth
            starts = starts[active]
            nodes = nodes[active]
            remaining = remaining[active]
        return match_lengths, values


@dataclass(frozen=True)
class Normalizer:
    """The normalisation settings of a model."""

    characters: CharacterMap | None
    add_dummy_space: bool
    remove_extra_spaces: bool
    escape_spaces: bool
    space_as_suffix: bool

    def normalize(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[Aligned, np.ndarray]:
        """Return the normalised texts and each one's end offset in the original data."""
        character_starts = np.arange(len(data), dtype=np.int32) * (data & 0xC0 != 0x80)
        texts = Aligned(data, offsets, np.maximum.accumulate(character_starts))
        ends = offsets[1:].copy()
        needs_space = (np.diff(offsets) > 0) & self.add_dummy_space
        texts, deleted = (
            self.characters.apply(texts) if self.characters else (texts, offsets[:0])
        )
        starts = offsets[:-1]
        if self.remove_extra_spaces:
            texts, ends = _trim_trailing_spaces(
                _collapse_spaces(texts), ends, self.escape_spaces
            )
            needs_space &= np.diff(texts.offsets) > 0
            first_deleted = np.append(deleted, len(data))[
                np.searchsorted(deleted, starts)
            ]
            starts = np.minimum(
                np.append(texts.sources, 0)[texts.offsets[:-1]], first_deleted
            )
        if self.space_as_suffix:
            texts = texts.insert_spaces(needs_space, texts.offsets[1:], ends)
        else:
            texts = texts.insert_spaces(needs_space, texts.offsets[:-1], starts)
        return (_escape_spaces(texts) if self.escape_spaces else texts), ends


def _drop_overlapping_matches(
    starts: np.ndarray, match_lengths: np.ndarray
) -> np.ndarray:
    """Drop matches that start inside an earlier retained match. The loop only visits overlapping matches."""
    stops = starts + match_lengths[starts]
    keep_mask = np.ones(len(starts), bool)
    for i in np.flatnonzero(starts[1:] < np.maximum.accumulate(stops)[:-1]) + 1:
        if starts[i] < stops[i - 1]:
            keep_mask[i], stops[i] = False, stops[i - 1]
    return starts[keep_mask]


def _collapse_spaces(texts: Aligned) -> Aligned:
    """Drop the leading spaces of any character or replacement that starts a text or follows a space."""
    positions = np.arange(len(texts.data))
    is_space = texts.data == SPACE
    unit_starts = np.maximum.accumulate(
        np.where(np.diff(texts.sources, prepend=-1) != 0, positions, 0)
    )
    text_starts = texts.offsets[offsets_to_segment_ids(texts.offsets)]
    last_non_space = np.maximum.accumulate(np.where(is_space, -1, positions))
    return texts.repeat(last_non_space >= np.maximum(unit_starts - 1, text_starts))


def _trim_trailing_spaces(
    texts: Aligned, ends: np.ndarray, trim_symbols: bool
) -> tuple[Aligned, np.ndarray]:
    """Drop trailing spaces. When spaces are escaped (``trim_symbols``), literal space symbols count as spaces."""
    data, is_space = texts.data, texts.data == SPACE
    is_symbol = (
        (data[:-2] == SPACE_SYMBOL[0])
        & (data[1:-1] == SPACE_SYMBOL[1])
        & (data[2:] == SPACE_SYMBOL[2])
    )
    is_space[np.flatnonzero(is_symbol & trim_symbols)[:, None] + np.arange(3)] = True
    non_space_ends = np.append(
        0, np.maximum.accumulate(np.where(is_space, 0, np.arange(1, len(data) + 1)))
    )
    stops = np.maximum(non_space_ends[texts.offsets[1:]], texts.offsets[:-1])
    ends = np.where(stops < texts.offsets[1:], np.append(texts.sources, 0)[stops], ends)
    return (
        texts.repeat(
            np.arange(len(data)) < stops[offsets_to_segment_ids(texts.offsets)]
        ),
        ends,
    )


def _escape_spaces(texts: Aligned) -> Aligned:
    escaped = texts.repeat(np.where(texts.data == SPACE, len(SPACE_SYMBOL), 1))
    np.place(escaped.data, escaped.data == SPACE, SPACE_SYMBOL)
    return escaped
