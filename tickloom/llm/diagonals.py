"""Align two tokenizations of the same bytes using galloping search along diagonals.

In a run of one-to-one matches, A's token ``i`` ends at the same offset as B's token ``i + shift``. Probes of
doubling length compare the end offsets at that shift to skip the run. At a mismatch, the irregular group is
resolved within a small window, which gives the next shift. The arrays are split into lanes at shared token
boundaries and all lanes advance in lockstep, so each step is a few vectorized operations for any number of texts.
"""

import numpy as np

from tickloom.llm.arrays import ranges

# Bit flags for which token ends at a link: A's, B's, or both (which ends a group).
A_ENDS, B_ENDS, BOTH_END = 1, 2, 3

_LANE_TOKENS = 64
_FIRST_PROBE, _FIRST_WINDOW = 2, 3


def compute_link_steps(
    a_ends: np.ndarray, b_ends: np.ndarray, lane_tokens: int = _LANE_TOKENS
) -> np.ndarray:
    """Return a flag for each pair of overlapping tokens, in order, indicating which of the two end there.

    Both arrays of end offsets must be strictly increasing and have the same final value.
    """
    overlaps = np.ones(len(a_ends), np.int64)
    ends_group = np.ones(len(a_ends), bool)
    lanes = _build_lanes(a_ends, b_ends, lane_tokens)
    while lanes.size:
        _skip_runs(a_ends, b_ends, lanes)
        lanes = _filter_active_lanes(lanes)
        _resolve_groups(a_ends, b_ends, lanes, overlaps, ends_group)
        lanes = _filter_active_lanes(lanes)
    steps = np.full(overlaps.sum(), B_ENDS, np.uint8)
    steps[overlaps.cumsum() - 1] = np.where(ends_group, BOTH_END, A_ENDS)
    return steps


def _build_lanes(
    a_ends: np.ndarray, b_ends: np.ndarray, lane_tokens: int
) -> np.ndarray:
    """Build a matrix with one column per lane: cursor into A, shift to B, and last token indices in A and B."""
    a_last = np.arange(len(a_ends) - 1, -1, -lane_tokens)[::-1]
    b_last = np.searchsorted(b_ends, a_ends[a_last])
    last_indices = np.stack([a_last, b_last])[:, a_ends[a_last] == b_ends[b_last]]
    a_first, b_first = np.pad(last_indices + 1, ((0, 0), (1, 0)))[:, :-1]
    return np.stack([a_first, b_first - a_first, *last_indices])


def _filter_active_lanes(lanes: np.ndarray) -> np.ndarray:
    cursor, _, a_last, _ = lanes
    return lanes.compress(cursor <= a_last, axis=1)


def _skip_runs(a_ends: np.ndarray, b_ends: np.ndarray, lanes: np.ndarray) -> None:
    """Advance each lane in place to its next mismatched end offset, or past its last token."""
    cursor, shift, a_last, _ = lanes
    active = np.arange(len(cursor))
    probe_length = _FIRST_PROBE
    while len(active):
        probe = cursor[active] + np.arange(probe_length)[:, None]
        matches = a_ends.take(probe, mode="clip") == b_ends.take(
            probe + shift[active], mode="clip"
        )
        skipped = np.logical_and.accumulate(matches).sum(axis=0)
        cursor[active] += skipped
        active = active[(skipped == probe_length) & (cursor[active] <= a_last[active])]
        probe_length *= 2


def _resolve_groups(
    a_ends: np.ndarray,
    b_ends: np.ndarray,
    lanes: np.ndarray,
    overlaps: np.ndarray,
    ends_group: np.ndarray,
) -> None:
    """Advance each lane in place past its irregular group, recording how many B tokens each A token overlaps."""
    cursor, shift, a_last, b_last = lanes
    pending = np.arange(len(cursor))
    width = _FIRST_WINDOW
    while len(pending):
        window = cursor[pending, None] + np.arange(width)
        a_window_ends = a_ends[np.minimum(window, a_last[pending, None])].ravel()
        b_window_ends = b_ends[
            np.minimum(window + shift[pending, None], b_last[pending, None])
        ].ravel()
        b_indices = np.searchsorted(b_window_ends, a_window_ends)
        is_shared_end = (
            b_window_ends.take(b_indices, mode="clip") == a_window_ends
        ).reshape(window.shape)
        found = is_shared_end.any(axis=1)
        lengths = is_shared_end.argmax(axis=1) + 1

        starts = np.flatnonzero(found) * width
        lengths = lengths[found]
        resolved = pending[found]
        b_advances = np.diff(b_indices, prepend=0)
        b_advances[starts] = b_indices[starts] - starts
        group_indices = ranges(starts, lengths)
        a_indices = window.ravel()[group_indices]
        overlaps[a_indices], ends_group[a_indices] = (
            b_advances[group_indices] + 1,
            is_shared_end.ravel()[group_indices],
        )
        cursor[resolved] += lengths
        shift[resolved] += b_indices[starts + lengths - 1] - (starts + lengths - 1)
        pending, width = pending[~found], 2 * width
