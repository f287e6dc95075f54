"""Exact substring deduplication with suffix arrays: remove text that appears in an earlier document.

A corpus-wide suffix array is too large for one task, so windows are partitioned by anchor:

1. Deduplicate identical texts, keeping the smallest id.
2. Shuffle the anchor fingerprints. A run of windows whose anchor occurs in no other text cannot be a duplicate.
3. Extract the bytes of the remaining runs as segments and shuffle them by anchor.
4. Suffix-sort each anchor's segments. Equal windows become adjacent, which shows whether each occurs in an
   earlier document. The few skewed anchors are aggregated per window instead.

Anchors are only used to filter and partition: windows are compared by their bytes, and whole texts by SHA-256.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.anchors import MIN_WINDOW_BYTES, find_anchor_runs
from tickloom.llm.arrays import (
    to_binary_array,
    flat_bytes,
    flatten_lists,
    lengths_to_offsets,
    offsets_to_segment_ids,
    ranges,
)
from tickloom.llm.batches import Columns, map_chunks
from tickloom.llm.scratch import Store, scratch, materialize_result
from tickloom.llm.shared_runs import find_shared_runs
from tickloom.llm.window_matching import find_repeated_windows
from tickloom.operators.scaling.joins import lookup, disable_broadcast

MAX_DOC_ID = 2**63 - 1
# Approximate number of segments sorted per task.
SEGMENTS_PER_SHARD = 100_000
# An anchor with more segments than this is treated as skewed.
SKEW_THRESHOLD = 128


def remove_repeats(docs: DataFrame, window: int = 50) -> DataFrame:
    """Add each text's ``removed`` byte spans (``start``, ``end``) and its remaining bytes, ``kept``.

    A byte is removed if it lies in a substring of ``window`` bytes that also occurs in a document with a
    smaller ``doc_id``. Duplicates within a document are preserved, as are those among rows with the same id,
    each of which gets its own result. A null id sorts last, a null text is treated as empty, and texts
    shorter than the window are unchanged. Existing ``removed`` and ``kept`` columns are overwritten.
    Empty input returns no rows.
    """
    rows = _with_spans(docs.drop("removed", "kept"), window)
    return rows.select("row.*", "removed", _remaining_bytes().alias("kept"))


def without_repeats(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove duplicate spans from ``text``, along with any character split by a span boundary.

    Rows left empty or whitespace-only by the removal are dropped; rows with no duplicate spans are unchanged.
    """
    is_unchanged = F.size("removed") == 0
    text = F.when(is_unchanged, F.col("row.text")).otherwise(
        _remaining_bytes(whole_characters=True).cast("string")
    )
    rows = _with_spans(docs, window).withColumn(
        "row", F.col("row").withField("text", text)
    )
    return rows.filter(is_unchanged | F.col("row.text").rlike(r"\S")).select("row.*")


def _with_spans(docs: DataFrame, window: int) -> DataFrame:
    if window < MIN_WINDOW_BYTES:
        raise ValueError(f"the window must have at least {MIN_WINDOW_BYTES} bytes")
    join_keys = [
        F.coalesce(F.col("doc_id").cast("long"), F.lit(MAX_DOC_ID)).alias("id"),
        F.xxhash64("text").alias("key"),
    ]
    texts = docs.select(*join_keys, "text").filter(F.octet_length("text") >= window)
    with scratch(docs.sparkSession, "repeats") as materialize:
        spans = materialize_result(
            _find_repeated_spans(texts, window, materialize), "repeated-spans"
        )
    rows = docs.select(*join_keys, F.struct("*").alias("row"))
    return rows.join(spans, ["id", "key"], "left").select(
        "row", F.coalesce("spans", F.array()).alias("removed")
    )


def _find_repeated_spans(
    texts: DataFrame, window: int, materialize: Store
) -> DataFrame:
    """Return the maximal ``spans`` to remove per ``id`` and hash ``key``, omitting texts that have none."""
    digest = F.unhex(F.sha2("text", 256)).alias("digest")
    size = F.octet_length("text").alias("size")
    metadata = materialize(texts.select("id", "key", digest, size))
    originals = metadata.groupBy("key", "digest").agg(F.min("id").alias("first_id"))
    duplicates = (
        lookup(metadata, originals, ["key", "digest"])
        .filter("id > first_id")
        .select("id", "key", "size")
    )
    shared_runs = materialize(
        find_shared_runs(texts, metadata.agg(F.sum("size")).first()[0] or 0, window)
    )
    candidates = materialize(
        shared_runs.join(originals, "key").select(
            F.col("first_id").alias("id"), "key", "runs"
        )
    )
    extract_segments = partial(_extract_segments, window=window)
    schema = "id long, key long, start int, anchor long, lead int, segment binary"
    segments = materialize(
        map_chunks(texts.join(candidates, ["id", "key"]), extract_segments, schema)
    )
    matches = _find_matches(segments, window, materialize)
    full_text_spans = F.array(_span(F.lit(0), F.col("size"))).alias("spans")
    return _merge_spans(matches).unionByName(
        duplicates.distinct().select("id", "key", full_text_spans)
    )


def _extract_segments(rows: pa.RecordBatch, texts: pa.Array, window: int) -> Columns:
    data, offsets = flat_bytes(texts)
    runs = find_anchor_runs(data, offsets, window)
    run_indices, list_offsets = flatten_lists(rows["runs"])
    row_indices = offsets_to_segment_ids(list_offsets)
    # Texts with colliding hash keys also receive each other's run indices, which may be out of range.
    in_range = run_indices < np.diff(runs.offsets)[row_indices]
    row_indices = row_indices[in_range]
    selected_runs = runs.offsets[row_indices] + run_indices[in_range]
    starts = runs.starts[selected_runs]
    lengths = runs.counts[selected_runs] + window - 1
    return {
        "id": rows["id"].take(row_indices),
        "key": rows["key"].take(row_indices),
        "start": (starts - offsets[row_indices]).astype(np.int32),
        "anchor": runs.anchor_hashes[selected_runs].view(np.int64),
        "lead": runs.leads[selected_runs].astype(np.int32),
        "segment": to_binary_array(
            data[ranges(starts, lengths)], lengths_to_offsets(lengths)
        ),
    }


def _find_matches(segments: DataFrame, window: int, materialize: Store) -> DataFrame:
    """Return the span (``start``, ``end``) of every run of windows that also occurs under a smaller id."""
    skewed_anchors = materialize(
        segments.groupBy("anchor")
        .count()
        .filter(F.col("count") > SKEW_THRESHOLD)
        .select("anchor")
    )
    n_shards = segments.count() // SEGMENTS_PER_SHARD + 1
    matches = (
        lookup(segments, skewed_anchors, "anchor", "left_anti")
        .withColumn("shard", F.pmod("anchor", F.lit(n_shards)).cast("int"))
        .repartitionById(n_shards, "shard")
        .groupBy("shard")
        .applyInArrow(
            lambda shard: find_repeated_windows(shard, window),
            "id long, key long, start int, end int",
        )
    )
    return materialize(matches).union(
        _find_skewed_matches(
            lookup(segments, skewed_anchors, "anchor", "left_semi"), window, materialize
        )
    )


def _find_skewed_matches(
    segments: DataFrame, window: int, materialize: Store
) -> DataFrame:
    """Find matches for skewed anchors, which may be too large for one task.

    Identical segments are deduplicated first, then the windows of the remaining segments.
    """

    def flag_duplicates(rows: DataFrame) -> DataFrame:
        first_ids = rows.groupBy("segment").agg(F.min("id").alias("first_id"))
        return lookup(rows, disable_broadcast(first_ids), "segment").withColumn(
            "later", F.expr("id > first_id")
        )

    flagged_segments = materialize(flag_duplicates(segments.drop("anchor", "lead")))
    window_offsets = F.explode(F.sequence(F.lit(0), F.length("segment") - window))
    windows = (
        flagged_segments.filter("NOT later")
        .withColumn("shift", window_offsets)
        .selectExpr(
            "id",
            "key",
            "start + shift AS start",
            f"substr(segment, shift + 1, {window}) AS segment",
        )
    )
    duplicates = flagged_segments.unionByName(flag_duplicates(windows)).filter("later")
    return duplicates.selectExpr("id", "key", "start", "start + length(segment) AS end")


def _merge_spans(matches: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent matches into maximal spans.

    Matches never contain one another, so sorting by start also sorts them by end.
    """
    packed = F.shiftleft(F.col("start").cast("long"), 32) + F.col("end")
    grouped = matches.groupBy("id", "key").agg(
        F.sort_array(F.collect_set(packed)).alias("hits")
    )
    bounds = grouped.withColumns(
        {
            "starts": F.transform(
                "hits", lambda hit: F.shiftright(hit, 32).cast("int")
            ),
            "ends": F.transform("hits", lambda hit: (hit % 2**32).cast("int")),
        }
    )
    span_starts = F.filter(
        "starts", lambda start, i: F.coalesce(start > F.get("ends", i - 1), F.lit(True))
    )
    span_ends = F.filter(
        "ends", lambda end, i: F.coalesce(end < F.get("starts", i + 1), F.lit(True))
    )
    return bounds.select(
        "id", "key", F.zip_with(span_starts, span_ends, _span).alias("spans")
    )


def _span(start: Column, end: Column) -> Column:
    return F.struct(start.alias("start"), end.alias("end"))


def _remaining_bytes(whole_characters: bool = False) -> Column:
    """Return the bytes of ``row.text`` outside the ``removed`` spans."""

    def remove_spans(text: bytes, spans: list[dict[str, int]]) -> bytes:
        bounds = [
            0,
            *(span[field] for span in spans for field in ("start", "end")),
            len(text),
        ]
        parts = (
            text[start:end]
            for start, end in zip(bounds[::2], bounds[1::2], strict=True)
        )
        return b"".join(
            part.decode(errors="ignore").encode() if whole_characters else part
            for part in parts
        )

    @F.arrow_udf("binary")
    def remove_spans_udf(texts: pa.Array, removed: pa.Array) -> pa.Array:
        return pa.array(
            map(remove_spans, texts.fill_null(b"").to_pylist(), removed.to_pylist()),
            pa.binary(),
        )

    text = F.col("row.text").cast("binary")
    has_spans = F.size("removed") > 0
    # Marked nondeterministic only so that a filter on the result does not evaluate the UDF twice.
    remaining = remove_spans_udf.asNondeterministic()(
        F.when(has_spans, text), "removed"
    )
    return F.when(has_spans, remaining).otherwise(F.coalesce(text, F.lit(b"")))
