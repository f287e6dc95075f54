"""Vectorized block-max WAND (Ding and Suel, 2011) over one shard of an inverted index.

Each posting list has an upper bound, a maximum per block and, during a query, a cursor. The threshold is the k-th
highest score so far. Documents that cannot reach it are pruned with progressively tighter bounds:

1. With the cursors sorted by document, the *pivot* is the first one at which the cumulative upper bound reaches
   the threshold. All cursors advance to it.
2. Block maxima are summed over a stride of documents starting at the pivot. A block is skipped if it covers
   no document with a sufficient sum.
3. The remaining blocks are read, and each document's bound is tightened to the maxima of the blocks containing it.
   Lists whose bounds are too low to produce a pivot are read last, and only where candidates remain.
4. Documents that can still reach the threshold are looked up in the dense lists. The remaining candidates are
   scored and the threshold is updated.

A block of a dense list is a range of documents, and dense lists are never scanned. A block of a sparse list is
a run of consecutive postings. To keep block maxima tight, a sparse term has one list per *layer* of similar term
frequencies, and each maximum is stored as a multiple of the per-document *scale*, since a block may contain both
very short and very long texts.
"""

from dataclasses import dataclass, field
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from tickloom.llm.arrays import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    ranges,
    run_offsets,
)

BLOCK_SIZE = 8
# A posting list is dense if it has at least one posting per this many documents.
DENSE_LIST = 8
# Term frequencies at which a new layer starts.
LAYER_STARTS = (2, 3, 5)
STRIDE = 2048 * BLOCK_SIZE
# A list is deferred by one tier for each of these fractions of the threshold that exceeds the sum of its upper
# bound and all smaller ones.
TIER_FRACTIONS = np.array([1, 1 / 2, 1 / 4, 1 / 8])
# Relative margin that exceeds the rounding error in a sum of block maxima.
_FLOAT32_ROUNDOFF = 2.0**-24


@dataclass
class _TopKHits:
    """The current top ``k`` documents and the score ``threshold`` that a new candidate must reach."""

    k: int
    threshold: float
    ids: np.ndarray = field(default_factory=lambda: np.empty(0, np.int64))
    scores: np.ndarray = field(default_factory=lambda: np.empty(0))

    def offer(self, ids: np.ndarray, scores: np.ndarray) -> None:
        if (meets_threshold := scores >= self.threshold).any():
            ids = np.append(self.ids, ids[meets_threshold])
            scores = np.append(self.scores, scores[meets_threshold])
            top_indices = np.lexsort((ids, -scores))[: self.k]
            self.ids, self.scores = ids[top_indices], scores[top_indices]
            if len(top_indices) == self.k:
                self.threshold = self.scores[-1]


class _SparseBlocks(NamedTuple):
    """Blocks read from sparse lists, with their query weights and the documents they contain."""

    blocks: np.ndarray
    weights: np.ndarray
    docs: np.ndarray


class _DenseLists(NamedTuple):
    """Query weights of the dense lists (0 if not queried) and their combined upper bound per document range."""

    weights: np.ndarray
    bounds: np.ndarray


def _score_upper_bounds(impacts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Compute weighted sums in single precision, adding a margin that exceeds any rounding error."""
    safety_factor = np.float64(1 + (len(weights) + 4) * 2.0**-23)
    return np.ceil(impacts @ weights.astype(np.float32) * safety_factor) + len(weights)


def _split_into_tiers(
    bounds: np.ndarray, n_blocks: np.ndarray, threshold: float
) -> list[slice]:
    """Split the blocks of lists sorted by descending ``bounds`` into tiers, in read order.

    Small trailing tiers are merged into the previous one, since they do not justify a separate pass.
    """
    tail_bounds = bounds[::-1].cumsum()
    starts = lengths_to_offsets(n_blocks)
    splits = starts[len(bounds) - tail_bounds.searchsorted(threshold * TIER_FRACTIONS)]
    return [
        slice(*span)
        for span in pairwise(
            sorted({0, *splits[4 * splits < 3 * starts[-1]], starts[-1]})
        )
    ]


class Shard:
    """One shard of an inverted index.

    The postings of ``terms[i]`` are ``docs``, ``counts`` and ``impacts`` from ``offsets[i]`` to ``offsets[i + 1]``.
    ``terms`` are sorted, as are each term's ``docs``, which are indices into ``doc_ids``. Any positive ``scales``
    give the same hits, but using each document's single-occurrence impact prunes best.

    Three counters track query cost: ``postings_read`` for sparse blocks, ``lookups`` for dense lists, and
    ``postings_scored`` for both.
    """

    def __init__(
        self,
        doc_ids: np.ndarray,
        terms: np.ndarray,
        offsets: np.ndarray,
        docs: np.ndarray,
        counts: np.ndarray,
        impacts: np.ndarray,
        scales: np.ndarray,
    ):
        self.doc_ids, self.terms = doc_ids, terms
        self.n_docs = len(doc_ids)
        self.n_ranges = len(doc_ids) // BLOCK_SIZE + 1
        self.postings_read = self.lookups = self.postings_scored = 0
        self.scales = np.pad(scales, (0, self.n_ranges * BLOCK_SIZE - self.n_docs))
        self.range_scales = self.scales.reshape(-1, BLOCK_SIZE).max(axis=1)
        self.least_scale = scales.min()
        order, is_dense = self._cut_layers(np.diff(offsets), counts)
        # A zero-impact sentinel posting after all documents terminates the last list and represents missing postings.
        docs = docs[order]
        self.impacts = np.append(impacts[order], 0.0)
        self.keys = np.append(
            offsets_to_segment_ids(self.offsets) * self.n_docs + docs,
            len(is_dense) * self.n_docs,
        )
        self.upper_bounds = np.maximum.reduceat(self.impacts, self.offsets[:-1])
        self._cut_ranges(np.flatnonzero(is_dense), docs)
        self._cut_runs(np.where(is_dense, 0, np.diff(self.offsets)), docs)

    def _cut_layers(
        self, doc_freqs: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Split postings into lists by term and layer; return the new posting order and a mask of the dense lists."""
        n_layers = len(LAYER_STARTS) + 1
        is_dense = doc_freqs >= max(self.n_docs / DENSE_LIST, BLOCK_SIZE)
        base_keys = n_layers * np.arange(len(doc_freqs) + 1, dtype=np.int32)
        list_keys = base_keys[:-1].repeat(doc_freqs)
        is_sparse = (~is_dense).repeat(doc_freqs)
        for start in LAYER_STARTS:
            list_keys += is_sparse & (counts >= start)
        order = list_keys.argsort(kind="stable")
        self.offsets = run_offsets(list_keys[order])
        list_keys = list_keys[order[self.offsets[:-1]]]
        self.first_lists = list_keys.searchsorted(base_keys)
        return order, is_dense[list_keys // n_layers]

    def _cut_ranges(self, lists: np.ndarray, docs: np.ndarray) -> None:
        self.dense_rows = np.full(len(self.upper_bounds), -1, np.int32)
        self.dense_rows[lists] = np.arange(len(lists))
        self.dense_postings = np.full(
            (self.n_ranges * BLOCK_SIZE, len(lists)), len(docs), np.int32
        )
        for row, (start, stop) in enumerate(
            zip(self.offsets[lists], self.offsets[lists + 1], strict=True)
        ):
            self.dense_postings[docs[start:stop], row] = np.arange(start, stop)
        self.dense_impacts = self.impacts.astype(np.float32)[self.dense_postings]
        self.range_maxima = (
            self.dense_impacts.reshape(self.n_ranges, BLOCK_SIZE, len(lists))
            .max(axis=1)
            .T.copy()
        )

    def _cut_runs(self, lengths: np.ndarray, docs: np.ndarray) -> None:
        """Split sparse lists into blocks, padding each list's last block with the sentinel document ``n_docs``."""
        self.first_blocks = lengths_to_offsets(-(-lengths // BLOCK_SIZE))
        lists = offsets_to_segment_ids(self.first_blocks)
        self.block_starts = self.offsets[lists] + BLOCK_SIZE * (
            np.arange(len(lists)) - self.first_blocks[lists]
        )
        stops = np.minimum(self.block_starts + BLOCK_SIZE, self.offsets[lists + 1])
        self.first_ranges, self.stop_ranges = (
            docs[self.block_starts] // BLOCK_SIZE,
            docs[stops - 1] // BLOCK_SIZE + 1,
        )
        self.block_docs = np.full(
            (len(lists), BLOCK_SIZE), self.n_docs, np.min_scalar_type(self.n_docs)
        )
        self.block_maxima = np.zeros(len(lists))
        for slot in range(BLOCK_SIZE):
            blocks = np.flatnonzero(self.block_starts + slot < stops)
            postings = self.block_starts[blocks] + slot
            self.block_docs[blocks, slot] = docs[postings]
            normalized_impacts = (
                self.impacts[postings]
                / self.scales[docs[postings]]
                * (1 + _FLOAT32_ROUNDOFF)
            )
            self.block_maxima[blocks] = np.maximum(
                self.block_maxima[blocks], normalized_impacts
            )

    def top(
        self,
        terms: np.ndarray,
        weights: np.ndarray,
        k: int,
        threshold: float,
        resolution: float,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the top ``k`` documents with a positive score of at least ``threshold``.

        ``terms`` are indices into ``self.terms``. Ties go to the smaller id. Each term's score is quantized to
        a multiple of ``resolution``, a power of two no smaller than one ULP of the highest possible total. This
        makes sums exact, so identical documents get the same score in any shard.
        """
        n_lists = self.first_lists[terms + 1] - self.first_lists[terms]
        lists = ranges(self.first_lists[terms], n_lists)
        weights = weights.repeat(n_lists) / resolution
        bounds = np.ceil(weights * self.upper_bounds[lists])
        order = np.argsort(-bounds)
        lists = lists[order]
        weights = weights[order]
        bounds = bounds[order]
        hits = _TopKHits(k, max(threshold / resolution, 1.0))
        cursors = self.offsets[lists]
        while (
            pivot := self._pivot(lists, cursors, bounds, hits.threshold)
        ) < self.n_docs:
            stride = slice(pivot, min(pivot + STRIDE, self.n_docs))
            starts = self._seek(lists, cursors, stride.start)
            cursors = self._seek(lists, starts, stride.stop)
            has_postings = cursors > starts
            rows = self.dense_rows[lists]
            is_dense = has_postings & (rows >= 0)
            is_sparse = has_postings & (rows < 0)
            dense = self._bound_ranges(rows[is_dense], weights[is_dense], stride)
            blocks, n_blocks = self._blocks_between(
                lists[is_sparse], starts[is_sparse], cursors[is_sparse]
            )
            tiers = _split_into_tiers(bounds[is_sparse], n_blocks, hits.threshold)
            sparse, sparse_bounds = self._open(
                blocks,
                weights[is_sparse].repeat(n_blocks),
                tiers,
                hits.threshold - dense.bounds,
            )
            self._evaluate(sparse, sparse_bounds, dense, stride, hits)
        return hits.ids, hits.scores * resolution

    def _seek(self, lists: np.ndarray, cursors: np.ndarray, doc: int) -> np.ndarray:
        """Return the cursors advanced to their first posting at or after ``doc``."""
        if doc == self.n_docs:
            return self.offsets[lists + 1]
        cursors = cursors.copy()
        targets = lists * self.n_docs + doc
        needs_advance = self.keys[cursors] < targets
        cursors[needs_advance] = self.keys.searchsorted(targets[needs_advance])
        return cursors

    def _pivot(
        self,
        lists: np.ndarray,
        cursors: np.ndarray,
        bounds: np.ndarray,
        threshold: float,
    ) -> int:
        """Return the first document that can still reach the threshold, or ``n_docs`` if there is none."""
        is_active = cursors < self.offsets[lists + 1]
        current_docs = self.keys[cursors[is_active]] - lists[is_active] * self.n_docs
        order = current_docs.argsort()
        pivot_index = bounds[is_active][order].cumsum().searchsorted(threshold)
        return (
            current_docs[order[pivot_index]]
            if pivot_index < len(order)
            else self.n_docs
        )

    def _bound_ranges(
        self, rows: np.ndarray, weights: np.ndarray, stride: slice
    ) -> _DenseLists:
        dense = _DenseLists(np.zeros(len(self.range_maxima)), np.zeros(self.n_ranges))
        range_slice = slice(stride.start // BLOCK_SIZE, stride.stop // BLOCK_SIZE + 1)
        dense.weights[rows] = weights
        dense.bounds[range_slice] = _score_upper_bounds(
            self.range_maxima[rows, range_slice].T, weights
        )
        return dense

    def _blocks_between(
        self, lists: np.ndarray, starts: np.ndarray, stops: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the blocks covering each list's postings from ``starts`` to ``stops``, and their count per list."""
        shift = BLOCK_SIZE * self.first_blocks[lists] - self.offsets[lists]
        start_blocks = (starts + shift) // BLOCK_SIZE
        counts = (stops - 1 + shift) // BLOCK_SIZE + 1 - start_blocks
        return ranges(start_blocks, counts), counts

    def _open(
        self,
        blocks: np.ndarray,
        weights: np.ndarray,
        tiers: list[slice],
        min_scores: np.ndarray,
    ) -> tuple[list[_SparseBlocks], np.ndarray]:
        """Read blocks overlapping ranges that can reach ``min_scores``; return them with per-document upper bounds."""
        maxima = weights * self.block_maxima.take(blocks) + 2 / self.least_scale
        starts = self.first_ranges.take(blocks)
        stops = self.stop_ranges.take(blocks)
        size = self.n_ranges + 1
        deltas = (
            np.bincount(starts[t], maxima[t], size)
            - np.bincount(stops[t], maxima[t], size)
            for t in tiers
        )
        bounds_by_tier = [delta[:-1].cumsum() for delta in deltas]
        sparse = []
        doc_bounds = np.zeros(self.n_ranges * BLOCK_SIZE)
        unread_bounds = sum(bounds_by_tier) + _FLOAT32_ROUNDOFF * maxima.sum()
        for tier, tier_bounds in zip(tiers, bounds_by_tier, strict=True):
            read_bounds = (
                doc_bounds.reshape(-1, BLOCK_SIZE).T.copy().max(axis=0) if sparse else 0
            )
            candidate_cumsum = lengths_to_offsets(
                (read_bounds + unread_bounds) * self.range_scales >= min_scores
            )
            selected = candidate_cumsum.take(stops[tier]) > candidate_cumsum.take(
                starts[tier]
            )
            selected = tier if selected.all() else tier.start + np.flatnonzero(selected)
            docs = (
                self.block_docs.take(blocks[selected], axis=0).ravel().astype(np.intp)
            )
            doc_bounds += np.bincount(
                docs, maxima[selected].repeat(BLOCK_SIZE), len(doc_bounds)
            )
            sparse.append(_SparseBlocks(blocks[selected], weights[selected], docs))
            doc_bounds[self.n_docs], unread_bounds = 0, unread_bounds - tier_bounds
            self.postings_read += len(docs)
        return sparse, doc_bounds * self.scales

    def _evaluate(
        self,
        sparse: list[_SparseBlocks],
        sparse_bounds: np.ndarray,
        dense: _DenseLists,
        stride: slice,
        hits: _TopKHits,
    ) -> None:
        """Score the remaining candidates. While the threshold is low, start with those that have the highest bounds."""
        bounds = sparse_bounds + dense.bounds.repeat(BLOCK_SIZE)
        first_batch_size = BLOCK_SIZE * hits.k
        batches = [stride.start + np.flatnonzero(bounds[stride] >= hits.threshold)]
        if len(batches[0]) > max(
            first_batch_size, np.count_nonzero(bounds[stride]) // 2
        ):
            batches = np.split(
                batches[0][np.argpartition(-bounds[batches[0]], first_batch_size)],
                [first_batch_size],
            )
        for docs in batches:
            docs = docs[bounds[docs] >= hits.threshold]
            dense_bounds = _score_upper_bounds(
                self.dense_impacts.take(docs, axis=0), dense.weights
            )
            self.lookups += len(docs) * np.count_nonzero(dense.weights)
            if len(docs := docs[sparse_bounds[docs] + dense_bounds >= hits.threshold]):
                hits.offer(self.doc_ids[docs], self._scores(sparse, dense, docs))

    def _scores(
        self, sparse: list[_SparseBlocks], dense: _DenseLists, docs: np.ndarray
    ) -> np.ndarray:
        rows = np.flatnonzero(dense.weights)
        is_candidate = np.zeros(self.n_docs + 1, bool)
        term_scores = np.ceil(
            self.impacts.take(self.dense_postings[docs].take(rows, axis=1))
            * dense.weights[rows]
        )
        scores, is_candidate[docs] = term_scores.sum(axis=1), True
        self.postings_scored += term_scores.size
        for tier in sparse:
            positions = np.flatnonzero(is_candidate.take(tier.docs))
            block_indices = positions // BLOCK_SIZE
            postings = (
                self.block_starts.take(tier.blocks.take(block_indices))
                + positions
                - BLOCK_SIZE * block_indices
            )
            term_scores = np.ceil(
                tier.weights.take(block_indices) * self.impacts.take(postings)
            )
            scores += np.bincount(tier.docs.take(positions), term_scores, self.n_docs)[
                docs
            ]
            self.postings_scored += term_scores.size
        return scores
