"""Content-defined anchors for co-locating identical byte windows without shuffling every window.

A window's anchor is a substring selected using only the window's content, so identical windows have the same
anchor regardless of position. Adjacent windows usually share an anchor (mod-minimizers: Groot Koerkamp
and Pibiri, 2024) and form a *run*; the average run spans about a quarter of the window size.
"""

from typing import NamedTuple

import numpy as np

from tickloom.llm.arrays import bounded_slices, ranges, run_offsets, splitmix64

MIN_WINDOW_BYTES = 16
CACHE_FRIENDLY_BYTES = 1 << 16


class AnchorRuns(NamedTuple):
    """Runs in which windows ``start .. start + count - 1`` of the flat data share the anchor at ``start + lead``.

    ``offsets`` marks where each text's runs start.
    """

    starts: np.ndarray
    counts: np.ndarray
    leads: np.ndarray
    anchor_hashes: np.ndarray
    offsets: np.ndarray


def anchor_bytes(window: int) -> int:
    """Return the anchor length in bytes for the given window size."""
    return window + 1 - min(window * 2 // 5 - 1, (window - 7) // 2)


def find_anchor_runs(data: np.ndarray, offsets: np.ndarray, window: int) -> AnchorRuns:
    """Find the anchor runs of all texts. Every window contained in a single text belongs to exactly one run."""
    chunk_runs = [
        _find_chunk_runs(
            data[offsets[start] : offsets[stop]], offsets[start : stop + 1], window
        )
        for start, stop in list(bounded_slices(np.diff(offsets), CACHE_FRIENDLY_BYTES))
        or [(0, 0)]
    ]
    starts, counts, leads, hashes = map(np.concatenate, zip(*chunk_runs, strict=True))
    return AnchorRuns(starts, counts, leads, hashes, np.searchsorted(starts, offsets))


def _find_chunk_runs(
    data: np.ndarray, offsets: np.ndarray, window: int
) -> tuple[np.ndarray, ...]:
    anchor_length = anchor_bytes(window)
    n_candidates = window + 1 - anchor_length
    padded = np.pad(data, (0, window + 8))
    byte_8grams = np.ndarray(len(data) + window, "<u8", padded, strides=(1,))
    # Sliding minimum hash over 2 * n_candidates positions, computed by doubling; the low 32 bits store the position.
    minima = (byte_8grams * 0x9E3779B97F4A7C15) & 0xFFFFFFFF00000000 | np.arange(
        len(byte_8grams), dtype=np.uint64
    )
    span = 1
    while step := min(span, 2 * n_candidates - span):
        minima = np.minimum(minima[:-step], minima[step:])
        span = span + step
    starts = ranges(
        offsets[:-1] - offsets[0], np.maximum(np.diff(offsets) - window + 1, 0)
    )
    positions = minima.astype(np.uint32)[starts].astype(np.int64)
    positions -= n_candidates * (positions - starts >= n_candidates)
    bounds = run_offsets(positions)
    starts = starts[bounds[:-1]]
    positions = positions[bounds[:-1]]
    hashes = np.zeros(len(positions), np.uint64)
    for offset in (*range(0, anchor_length - 8, 8), anchor_length - 8):
        hashes = splitmix64(hashes ^ byte_8grams[positions + offset])
    return starts + offsets[0], np.diff(bounds), positions - starts, hashes
