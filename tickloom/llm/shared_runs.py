"""Find candidate duplicate runs of windows: those whose anchor fingerprint also occurs in another text.

There is an anchor about every 12 bytes of text, so entries are packed into one row per chunk and bucket
for the shuffle.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tickloom.llm.anchors import find_anchor_runs
from tickloom.llm.arrays import (
    to_binary_array,
    flat_bytes,
    to_list_array,
    ranges,
    run_offsets,
)
from tickloom.llm.batches import Columns, map_chunks
from tickloom.session import get_shuffle_partitions

# Bytes of input text whose anchors are compared per task.
BUCKET_BYTES = 8 << 20
PACKED_SCHEMA = "bucket int, settled boolean, keys binary, runs binary"


def find_shared_runs(texts: DataFrame, n_bytes: int, window: int) -> DataFrame:
    """Return, per text ``key``, the indices of the ``runs`` that may be shared with a text of a different key.

    An anchor found in several texts of one chunk is resolved map-side (``settled``) and sends only one
    representative to its bucket, so even a passage in a third of all documents does not cause skew.
    """
    buckets = max(get_shuffle_partitions(texts.sparkSession), n_bytes // BUCKET_BYTES)
    pack = partial(_pack_anchors, window=window, buckets=buckets)
    return (
        map_chunks(texts, pack, f"{PACKED_SCHEMA}, prints binary", chunk_bytes=8 << 20)
        .repartitionById(buckets, "bucket")
        .groupBy("bucket")
        .applyInArrow(lambda bucket: _find_shared(bucket, buckets), PACKED_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(_group_runs_by_text, "key long, runs array<int>")
    )


def _pack_anchors(
    rows: pa.RecordBatch, texts: pa.Array, window: int, buckets: int
) -> Columns:
    text_keys, unique_indices = np.unique(rows["key"].to_numpy(), return_index=True)
    anchor_runs = find_anchor_runs(*flat_bytes(texts.take(unique_indices)), window)
    hashes = anchor_runs.anchor_hashes
    counts = np.diff(anchor_runs.offsets)
    keys = text_keys.repeat(counts)
    runs = ranges(np.zeros_like(counts), counts).astype(np.int32)
    is_resolved, representatives = _flag_shared_hashes(hashes, keys)
    # Resolved entries other than the representatives only pass through, so they go to any bucket with fingerprint 0.
    is_passthrough = is_resolved.copy()
    is_passthrough[representatives] = False
    bucket_ids = (
        np.where(is_passthrough, keys ^ text_keys[0], (hashes >> 32).astype(np.int64))
        % buckets
    )
    return _pack(
        bucket_ids,
        is_resolved,
        keys=keys,
        runs=runs,
        prints=np.where(is_passthrough, 0, hashes.astype(np.uint32)),
    )


def _find_shared(bucket: pa.Table, buckets: int) -> pa.Table:
    keys, runs, fingerprints = _unpack(
        bucket, keys=np.int64, runs=np.int32, prints=np.uint32
    )
    is_resolved = (
        bucket["settled"]
        .to_numpy()
        .repeat(np.diff(flat_bytes(bucket["runs"].combine_chunks())[1]) // 4)
    )
    shared_indices = np.flatnonzero(
        is_resolved | _flag_shared_hashes(fingerprints, keys)[0]
    )
    keys, runs = _deduplicate_pairs(keys[shared_indices], runs[shared_indices])
    return pa.table(
        _pack(keys % buckets, np.ones(len(keys), bool), keys=keys, runs=runs)
    )


def _group_runs_by_text(bucket: pa.Table) -> pa.Table:
    keys, runs = _deduplicate_pairs(*_unpack(bucket, keys=np.int64, runs=np.int32))
    bounds = run_offsets(keys)
    return pa.table({"key": keys[bounds[:-1]], "runs": to_list_array(runs, bounds)})


def _pack(
    buckets: np.ndarray, is_resolved: np.ndarray, **columns: np.ndarray
) -> Columns:
    group_keys = 2 * buckets + is_resolved
    order = np.argsort(
        group_keys.astype(np.min_scalar_type(group_keys.max(initial=0))), kind="stable"
    )
    bounds = run_offsets(group_keys[order])
    first_indices = order[bounds[:-1]]
    packed = {
        name: to_binary_array(values[order].view(np.uint8), bounds * values.itemsize)
        for name, values in columns.items()
    }
    return {
        "bucket": buckets[first_indices].astype(np.int32),
        "settled": is_resolved[first_indices],
        **packed,
    }


def _unpack(rows: pa.Table, **dtypes: type) -> list[np.ndarray]:
    return [
        flat_bytes(rows[name].combine_chunks())[0].view(dtype)
        for name, dtype in dtypes.items()
    ]


def _deduplicate_pairs(
    keys: np.ndarray, runs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (key, run) pairs, grouped by key."""
    unique_keys, key_indices = np.unique(keys, return_inverse=True)
    pairs = np.sort(key_indices << 32 | runs)
    pairs = pairs[run_offsets(pairs)[:-1]]
    return unique_keys[pairs >> 32], pairs.astype(np.int32)


def _flag_shared_hashes(
    hashes: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the entries whose hash occurs under multiple keys, and one representative index per hash."""
    encoded = pa.array(hashes).dictionary_encode()
    groups = encoded.indices.to_numpy()
    representatives = np.empty(len(encoded.dictionary), np.int64)
    representatives[groups] = np.arange(len(groups))
    is_shared = np.zeros(len(representatives), bool)
    is_shared[groups[keys != keys[representatives][groups]]] = True
    return is_shared[groups], representatives
