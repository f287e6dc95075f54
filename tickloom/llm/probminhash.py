"""ProbMinHash signatures (Ertl, 2020) and probability Jaccard similarity for weighted word shingles."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tickloom.llm.arrays import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    ranges,
    splitmix64,
    segment_sums,
)
from tickloom.llm.words import split_words

GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15


class Shingles(NamedTuple):
    """The sorted ``hashes`` of each text's distinct shingles, weighted by occurrence count."""

    hashes: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    def of(self, text_id: int) -> tuple[np.ndarray, np.ndarray]:
        segment = slice(self.offsets[text_id], self.offsets[text_id + 1])
        return self.hashes[segment], self.weights[segment]


def weighted_shingles(texts: pa.Array, width: int) -> Shingles:
    """Build shingles of ``width`` lower-cased words. A shorter or empty text produces a single shingle."""
    words = split_words(texts).lower()
    lengths = np.maximum(words.counts, width)
    word_offsets = lengths_to_offsets(lengths)
    padded = np.zeros(word_offsets[-1] + width, np.uint64)
    padded[ranges(word_offsets[:-1], words.counts)] = words.hashes()[words.ids]
    rolling_hashes = np.zeros(word_offsets[-1], np.uint64)
    for shift in range(width):
        rolling_hashes = (
            rolling_hashes * GOLDEN_RATIO_64
            + padded[shift : shift + len(rolling_hashes)]
        )
    hashes = splitmix64(rolling_hashes[ranges(word_offsets[:-1], lengths - width + 1)])
    offsets = lengths_to_offsets(lengths - width + 1)
    for segment in np.split(hashes, offsets[1:-1]):
        segment.sort()
    is_run_start = np.ones(len(hashes) + 1, bool)
    is_run_start[1:-1] = hashes[1:] != hashes[:-1]
    is_run_start[offsets] = True
    run_offsets = np.flatnonzero(is_run_start)
    return Shingles(
        hashes[run_offsets[:-1]],
        np.diff(run_offsets),
        np.searchsorted(run_offsets, offsets),
    )


def compute_signatures(shingles: Shingles, n_registers: int) -> np.ndarray:
    """Return the low 16 hash bits of the earliest-arriving shingle for each text and register.

    Each shingle is a Poisson process, seeded by its hash, with its weight as the rate; each arrival is assigned
    to a random register. A shingle stops early once its arrival time exceeds its text's largest register
    minimum, since it can no longer update any register. Two texts match in a register with probability equal
    to their probability Jaccard similarity.
    """
    hashes = shingles.hashes
    weights = shingles.weights
    text_ids = offsets_to_segment_ids(shingles.offsets)
    min_arrivals = np.full((len(shingles.offsets) - 1, n_registers), np.inf)
    signatures = np.zeros(min_arrivals.shape, np.uint16)
    elapsed, n_drawn = np.zeros(len(hashes)), 0
    while len(hashes):
        # Draw more samples each round so single-shingle texts need few rounds; all texts use the same schedule.
        draw_indices = np.arange(
            n_drawn, n_drawn := n_drawn + 1 + n_drawn // 2, dtype=np.uint64
        )
        draws = splitmix64(hashes + (draw_indices[:, None] + 1) * GOLDEN_RATIO_64)
        interarrivals = (
            -np.log(((draws >> 24).astype(np.int64) + 0.5) * 2.0**-40) / weights
        )
        arrivals = elapsed + interarrivals.cumsum(axis=0)
        registers = text_ids * n_registers + (
            (draws & 0xFFFFFF) * n_registers >> 24
        ).astype(np.int64)
        np.minimum.at(min_arrivals.ravel(), registers.ravel(), arrivals.ravel())
        min_indices = np.flatnonzero(arrivals == min_arrivals.ravel()[registers])
        signatures.ravel()[registers.ravel()[min_indices]] = hashes[
            min_indices % len(hashes)
        ].astype(np.uint16)
        active = np.flatnonzero(arrivals[-1] < min_arrivals.max(axis=1)[text_ids])
        hashes = hashes[active]
        weights = weights[active]
        text_ids = text_ids[active]
        elapsed = arrivals[-1, active]
    return signatures


def unique_shingle_odds(shingles: Shingles) -> np.ndarray:
    """Return, for each text, the weight of shingles unique to it divided by the weight of its shared shingles.

    Two of these texts with odds a and b have a probability Jaccard similarity of at most 1 / (1 + a + b).
    """
    _, inverse, doc_freqs = np.unique(
        shingles.hashes, return_inverse=True, return_counts=True
    )
    unique_weights = segment_sums(
        shingles.weights * (doc_freqs[inverse] == 1), shingles.offsets
    )
    return unique_weights / np.maximum(
        segment_sums(shingles.weights, shingles.offsets) - unique_weights, 1e-9
    )


def probability_jaccard(shingles: Shingles, x_id: int, y_id: int) -> float:
    """Compute the exact similarity: the sum over shared shingles ``i`` of ``1 / sum_j max(x_j / x_i, y_j / y_i)``.

    Without repeated shingles, this equals the Jaccard similarity of the two sets.
    """
    (x_hashes, x_weights), (y_hashes, y_weights) = shingles.of(x_id), shingles.of(y_id)
    positions = np.minimum(np.searchsorted(y_hashes, x_hashes), len(y_hashes) - 1)
    is_shared = y_hashes[positions] == x_hashes
    x = x_weights[is_shared]
    y = y_weights[positions[is_shared]]
    order = np.argsort(x / y)
    x, y = x[order], y[order]
    # After sorting by x / y, the maximum is the y term for j <= i and the x term for j > i.
    x_suffix_sums = x_weights.sum() - x.cumsum()
    y_prefix_sums = y_weights.sum() - y.sum() + y.cumsum()
    return float((1 / (x_suffix_sums / x + y_prefix_sums / y)).sum())
