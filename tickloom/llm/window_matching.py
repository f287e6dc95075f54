"""Find byte windows that also occur in an earlier document, using suffix arrays over text segments."""

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from tickloom.llm.anchors import anchor_bytes
from tickloom.llm.arrays import (
    to_binary_array,
    bounded_slices,
    flat_bytes,
    offsets_to_segment_ids,
    run_offsets,
    segment_sums,
)
from tickloom.llm.suffix_array import suffix_arrays

SORT_BATCH_SIZE = 1 << 18
ANCHOR_SYMBOL = 256


def find_repeated_windows(shard: pa.Table, window: int) -> pa.Table:
    """Return ``id``, ``key``, ``start`` and ``end`` for each run of windows that also occur under a smaller id.

    ``shard`` contains every ``segment`` for a subset of anchors. ``start`` is the segment's offset in its text,
    and ``lead`` is the anchor's byte offset in the segment. One suffix array is built per anchor, and anchors
    with the same number of segments are batched together for sorting.
    """
    (data, offsets), length = flat_bytes(
        shard["segment"].combine_chunks()
    ), anchor_bytes(window)
    anchors = sliding_window_view(data, length)[offsets[:-1] + shard["lead"].to_numpy()]
    groups = (
        to_binary_array(anchors.ravel(), np.arange(len(offsets)) * length)
        .dictionary_encode()
        .indices.to_numpy()
    )
    order = np.lexsort((groups, np.bincount(groups)[groups]))
    rows = (
        shard.append_column("group", [groups])
        .take(order)
        .combine_chunks()
        .to_batches()[0]
    )
    bounds = run_offsets(groups[order])
    slices = bounded_slices(
        segment_sums(np.diff(offsets)[order] - length + 1, bounds), SORT_BATCH_SIZE
    )
    return pa.concat_tables(
        _matches(rows[bounds[start] : bounds[stop]], window) for start, stop in slices
    )


def _collapse_anchors(
    rows: pa.RecordBatch, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Replace each segment's anchor with a single symbol, since all windows in a group contain the same anchor."""
    data, offsets = flat_bytes(rows["segment"])
    symbols = data.astype(np.uint16)
    anchor_starts = offsets[:-1] + rows["lead"].to_numpy()
    symbols[anchor_starts] = ANCHOR_SYMBOL
    drop_indices = anchor_starts[:, None] + np.arange(1, length)
    return np.delete(symbols, drop_indices.ravel()), offsets - np.arange(
        len(offsets)
    ) * (length - 1)


def _matches(rows: pa.RecordBatch, window: int) -> pa.Table:
    """Return the spans of duplicate windows in a batch of anchor groups.

    Among suffixes long enough to contain a full window, identical windows are adjacent in the suffix array.
    Occurrences with the smallest id are treated as the originals.
    """
    (data, offsets), width = (
        _collapse_anchors(rows, anchor_bytes(window)),
        window - anchor_bytes(window) + 1,
    )
    segment_ids = offsets_to_segment_ids(offsets)
    suffixes = suffix_arrays(data, offsets[run_offsets(rows["group"].to_numpy())])
    suffixes = suffixes[
        (np.arange(len(data)) + width <= offsets[segment_ids + 1])[suffixes]
    ]
    windows = sliding_window_view(data, width)[suffixes]
    bounds = run_offsets(windows.view(f"S{2 * width}").ravel())
    doc_ids = rows["id"].to_numpy()[segment_ids[suffixes]]
    is_duplicate = np.zeros(len(data), bool)
    is_duplicate[suffixes] = doc_ids > np.minimum.reduceat(doc_ids, bounds[:-1]).repeat(
        np.diff(bounds)
    )
    starts, stops = (
        np.flatnonzero(np.diff(is_duplicate, prepend=False)).reshape(-1, 2).T
    )
    matches = rows.select(["id", "key", "start"]).take(segment_ids[starts])
    shifts = matches["start"].to_numpy() - offsets[segment_ids[starts]]
    start, end = (
        (positions + shifts).astype(np.int32)
        for positions in (starts, stops + window - 1)
    )
    return pa.table(
        {"id": matches["id"], "key": matches["key"], "start": start, "end": end}
    )
