"""Near-duplicate clustering using ProbMinHash, LSH banding and exact verification.

Identical texts are first deduplicated into a single node. Nodes whose signatures match in a band share
a bucket, and each bucket is resolved without enumerating all of its pairs:

1. Every member is verified against the bucket's hub (its smallest node id). This connects a group of
   duplicates in linear time.
2. A member outside the hub's cluster is unmatched (the ``stray`` column). Its signature is compared with
   those of all members of other clusters, in tiles of bounded size. Candidate pairs are verified within
   their tile, which emits only one edge per cluster merge.
3. For buckets whose unmatched members would span several tiles, shingle frequencies are counted first. Two
   texts that each have too many unique shingles cannot be similar, so they are never compared.

The resulting clusters are the same as if every pair in every bucket had been verified.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.llm.arrays import (
    to_binary_array,
    flat_bytes,
    offsets_to_segment_ids,
    segment_sums,
)
from tickloom.llm.batches import Columns, map_chunks
from tickloom.llm.components import find_component_roots
from tickloom.llm.probminhash import (
    unique_shingle_odds,
    probability_jaccard,
    compute_signatures,
    weighted_shingles,
)
from tickloom.llm.scratch import Store, scratch, materialize_result
from tickloom.operators.scaling.joins import lookup, disable_broadcast

MAX_DOC_ID = 2**63 - 1
# A tile holds about TILE texts; every LOAD_BYTES of text length counts as one additional text.
TILE, LOAD_BYTES = 512, 4096
ROUNDING_TOLERANCE = 1e-9
_CELL_KEYS = ("bucket", "row", "column")


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate detection settings. The default banding misses 6 in 100,000 pairs at the threshold."""

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_registers: int = 6

    @property
    def registers(self) -> int:
        return self.bands * self.band_registers

    @property
    def least_agreement(self) -> float:
        """Minimum number of matching registers: five standard deviations below the mean at the threshold."""
        expected = self.registers * self.threshold
        return expected - 5 * math.sqrt(expected * (1 - self.threshold))


def duplicate_classes(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``class_id`` (smallest id in its cluster) and ``class_size`` (row count).

    A cluster is a connected component of the pairs whose exact probability Jaccard similarity meets the
    threshold. Null, empty and blank texts form one cluster. Rows are distinguished by text, so one id may
    appear in several clusters; null ids sort last. Other columns are ignored, and empty input gives empty
    output.
    """
    id_cols = (
        F.nullif(name, F.lit(MAX_DOC_ID)).alias(name) for name in ("doc_id", "class_id")
    )
    return (
        _assign_clusters(docs, config)
        .withColumnRenamed("id", "doc_id")
        .select(*id_cols, "class_size")
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each cluster, unchanged. Ties are broken by hash."""
    keys = _assign_clusters(docs, config).filter("stays").select("id", "digest")
    rows = docs.select(*_identity_columns(), F.struct("*").alias("row")).join(
        keys, ["id", "digest"], "left_semi"
    )
    dedup_window = Window.partitionBy("id", "digest").orderBy(
        F.xxhash64(F.col("row").cast("string"))
    )
    return (
        rows.withColumn("twin", F.row_number().over(dedup_window))
        .filter("twin = 1")
        .select("row.*")
    )


def _identity_columns() -> list[Column]:
    digest = F.unhex(F.substring(F.sha2(F.coalesce("text", F.lit("")), 256), 1, 32))
    return [
        F.coalesce(F.col("doc_id").cast("long"), F.lit(MAX_DOC_ID)).alias("id"),
        digest.alias("digest"),
    ]


def _assign_clusters(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each row's ``id``, ``digest`` and cluster, with ``stays`` marking the cluster's canonical row."""
    rows = docs.select(*_identity_columns(), "text")
    with scratch(docs.sparkSession, "near-duplicates") as store:
        signatures = store(_compute_signatures(rows, config))
        deduped = signatures.groupBy("digest", "signature").agg(
            F.min("id").alias("id"), F.count("*").alias("copies")
        )
        nodes = store(deduped.withColumn("node", F.monotonically_increasing_id()))
        members = store(_bucket_members(nodes, config))
        candidates = store(nodes.join(members.select("node").distinct(), "node"))
        candidate_rows = rows.join(candidates, ["id", "digest"]).dropDuplicates(
            ["id", "digest"]
        )
        load = 1 + F.coalesce(F.octet_length("text"), F.lit(0)) / LOAD_BYTES
        texts = store(
            candidate_rows.select("node", "text", "signature", load.alias("load"))
        )

        hub_pairs = members.filter("node != hub").select(
            F.col("node").alias("high"), F.col("hub").alias("low")
        )
        roots = find_component_roots(
            _verify_pairs(hub_pairs.distinct(), texts, config), store
        )
        non_hub_edges = store(_find_non_hub_edges(members, roots, texts, config, store))
        if not non_hub_edges.isEmpty():
            roots = find_component_roots(roots.union(non_hub_edges), store)

        node_roots = _with_roots(nodes.drop("signature"), roots)
        clusters = node_roots.groupBy("root").agg(
            F.min(F.struct("id", "digest")).alias("first"),
            F.sum("copies").alias("class_size"),
        )
        clusters_by_digest = lookup(
            node_roots.select("root", "digest"), clusters, "root"
        )
        is_canonical = F.struct("id", "digest") == F.col("first")
        result = lookup(
            signatures.select("id", "digest"), clusters_by_digest, "digest"
        ).select(
            "id",
            "digest",
            F.col("first.id").alias("class_id"),
            "class_size",
            is_canonical.alias("stays"),
        )
        return materialize_result(result, "duplicate-classes")


def _compute_signatures(rows: DataFrame, config: SimilarityConfig) -> DataFrame:
    def hash_chunk(chunk: pa.RecordBatch, texts: pa.Array) -> Columns:
        registers = compute_signatures(
            weighted_shingles(texts, config.shingle_words), config.registers
        )
        packed = to_binary_array(
            registers.ravel().view(np.uint8),
            np.arange(len(texts) + 1) * registers[0].nbytes,
        )
        return {"id": chunk["id"], "digest": chunk["digest"], "signature": packed}

    return map_chunks(
        rows, hash_chunk, "id long, digest binary, signature binary", 1 << 19
    )


def _bucket_members(nodes: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return ``bucket``, ``node`` and ``hub`` for buckets with multiple nodes. The bucket id encodes its band."""
    width = 2 * config.band_registers
    bands = config.bands
    bucket_keys = [
        F.pmod(
            F.xxhash64(F.substring("signature", band * width + 1, width)),
            MAX_DOC_ID // bands,
        )
        * bands
        + band
        for band in range(bands)
    ]
    entries = nodes.select("node", F.explode(F.array(*bucket_keys)).alias("bucket"))
    hubs = entries.groupBy("bucket").agg(
        F.min("node").alias("hub"), F.count("*").alias("size")
    )
    return lookup(entries, disable_broadcast(hubs.filter("size > 1")), "bucket")


def _with_roots(rows: DataFrame, roots: DataFrame) -> DataFrame:
    return rows.join(roots.toDF("node", "root"), "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the ``(high, low)`` node pairs whose texts meet the similarity threshold."""

    def verify_chunk(chunk: pa.RecordBatch, concatenated: pa.Array) -> Columns:
        data, offsets = flat_bytes(concatenated)
        text_offsets = np.sort(
            np.concatenate([offsets, offsets[:-1] + chunk["split"].to_numpy()])
        )
        encoded = to_binary_array(data, text_offsets).dictionary_encode()
        shingles = weighted_shingles(encoded.dictionary, config.shingle_words)
        scores = [
            probability_jaccard(shingles, *pair)
            for pair in encoded.indices.to_numpy().reshape(-1, 2)
        ]
        is_similar = np.array(scores) >= config.threshold - ROUNDING_TOLERANCE
        return {side: chunk[side].filter(is_similar) for side in ("high", "low")}

    texts = texts.select("node", "text").fillna("")
    df = lookup(
        lookup(pairs, texts.toDF("high", "first"), "high"),
        texts.toDF("low", "second"),
        "low",
    )
    rows = df.select(
        "high",
        "low",
        F.octet_length("first").alias("split"),
        F.concat("first", "second").alias("text"),
    )
    return map_chunks(rows, verify_chunk, "high long, low long")


def _find_non_hub_edges(
    members: DataFrame,
    roots: DataFrame,
    texts: DataFrame,
    config: SimilarityConfig,
    store: Store,
) -> DataFrame:
    """Return edges between the roots of clusters connected through a bucket's non-hub members.

    Cells first compare signatures only. Texts are then joined just for the entries in a candidate pair.
    """
    non_hub_members = _with_roots(members.filter("size > 2 AND node != hub"), roots)
    df = lookup(non_hub_members, roots.toDF("hub", "hub_root"), "hub", "left")
    is_unmatched = (F.col("root") != F.coalesce("hub_root", "hub")).alias("stray")
    df = store(
        df.join(texts.drop("text"), "node").select(
            "bucket", "node", "root", is_unmatched, "load", "signature"
        )
    )
    cells = _cells(_prune_non_hub_candidates(df, texts, config, store))
    entries = F.collect_list(F.struct("*")).alias("entries")

    def prefilter(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            filtered = (
                _Cell(pa.RecordBatch.from_struct_array(cell.values), config).involved()
                for cell in batch[0]
            )
            yield pa.concat_batches(filtered)

    def verify_cell(cell: pa.Table) -> pa.Table:
        return _Cell(cell.combine_chunks().to_batches()[0], config).links()

    candidates = (
        cells.groupBy(*_CELL_KEYS)
        .agg(entries)
        .select("entries")
        .mapInArrow(prefilter, cells.schema)
    )
    with_texts = lookup(candidates, texts.select("node", "text"), "node")
    return with_texts.groupBy(*_CELL_KEYS).applyInArrow(
        verify_cell, "high long, low long"
    )


def _prune_non_hub_candidates(
    placed: DataFrame, texts: DataFrame, config: SimilarityConfig, store: Store
) -> DataFrame:
    """In buckets skewed by shared boilerplate, probe only with texts that have little unique content.

    The ``unique_shingle_odds`` of two similar texts sum to at most ``1 / threshold - 1``, so one of them has at
    most half of that. Those members therefore cover every edge, just as the unmatched members do, and replace
    them as probes when their total load is smaller.
    """
    unmatched_load = F.sum(F.when(F.col("stray"), F.col("load"))).alias("stray_load")
    hot_buckets = store(
        placed.groupBy("bucket").agg(unmatched_load).filter(F.col("stray_load") > TILE)
    )
    if hot_buckets.isEmpty():
        return placed

    def explode_shingles(chunk: pa.RecordBatch, chunk_texts: pa.Array) -> Columns:
        hashes, weights, offsets = weighted_shingles(chunk_texts, config.shingle_words)
        text_ids = offsets_to_segment_ids(offsets)
        shares = weights / segment_sums(weights, offsets)[text_ids]
        return {
            "node": chunk["node"].take(text_ids),
            "shingle": hashes.view(np.int64),
            "share": shares,
        }

    members = lookup(placed.drop("signature"), hot_buckets, "bucket")
    candidates = texts.select("node", "text").join(members, "node", "left_semi")
    shingles = map_chunks(
        candidates, explode_shingles, "node long, shingle long, share double"
    )
    max_aggs = (F.max(name).alias(name) for name in ("node", "share"))
    doc_freqs = shingles.groupBy("shingle").agg(
        F.count("*").alias("holders"), *max_aggs
    )
    max_odds = (1 / (config.threshold - 2 * ROUNDING_TOLERANCE) - 1) / 2
    unique_shares = (
        doc_freqs.filter("holders = 1")
        .groupBy("node")
        .agg(F.sum("share").alias("private"))
    )
    distinctive = store(
        unique_shares.filter(F.col("private") > max_odds / (1 + max_odds))
    )
    boilerplate_load = F.sum(
        F.when(F.isnull("private"), F.col("load")).otherwise(0)
    ).alias("plain_load")
    loads = (
        members.join(distinctive, "node", "left")
        .groupBy("bucket", "stray_load")
        .agg(boilerplate_load)
    )
    is_probe = F.when(
        F.col("plain_load") < F.col("stray_load"), F.isnull("private")
    ).otherwise(F.col("stray"))
    flagged = lookup(
        placed.join(distinctive, "node", "left"), loads, "bucket", "left"
    ).withColumn("stray", is_probe)
    return store(flagged.select(*placed.columns))


def _cells(placed: DataFrame) -> DataFrame:
    """Split each bucket into cells, each pairing a tile of probes (flagged by ``asks``) with a tile of members."""
    tile_counts = placed.groupBy("bucket").agg(
        F.ceil(F.sum(F.when(F.col("stray"), F.col("load"))) / TILE).alias("rows"),
        F.ceil(F.sum("load") / TILE).alias("columns"),
    )

    def make_cell(row: Column, column: Column, is_probe: bool) -> Column:
        return F.struct(
            row.alias("row"), column.alias("column"), F.lit(is_probe).alias("asks")
        )

    salt = F.xxhash64("node")
    n_rows = F.col("rows")
    n_cols = F.col("columns")
    build_side = F.transform(
        F.sequence(F.lit(0), n_rows - 1),
        lambda row: make_cell(row, F.pmod(salt, n_cols), False),
    )
    probe_side = F.transform(
        F.sequence(F.lit(0), n_cols - 1),
        lambda col: make_cell(F.pmod(salt, n_rows), col, True),
    )
    assignments = F.inline(
        F.when(F.col("stray"), F.concat(build_side, probe_side)).otherwise(build_side)
    )
    return lookup(placed, tile_counts.filter("rows > 0"), "bucket").select(
        *placed.columns, assignments
    )


class _Cell:
    """Candidate pair generation and verification for the entries of one cell."""

    def __init__(self, entries: pa.RecordBatch, config: SimilarityConfig):
        self.entries, self.similarity = entries, config
        self.nodes, self.roots, self.strays, self.asks = (
            entries[name].to_numpy(zero_copy_only=False).copy()
            for name in ("node", "root", "stray", "asks")
        )

    def plausible(self) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each probe with the entries from other clusters that match in enough registers, best first.

        A pair is only emitted for the first band in which it matches.
        """
        bands = self.similarity.bands
        band = self.entries["bucket"][0].as_py() % bands
        registers = (
            flat_bytes(self.entries["signature"])[0]
            .view(np.uint16)
            .reshape(len(self.nodes), bands, -1)
        )
        for probe in np.flatnonzero(self.asks):
            eligible = ~self.strays | (self.nodes < self.nodes[probe])
            candidates = np.flatnonzero(
                ~self.asks & eligible & (self.roots != self.roots[probe])
            )
            matches = registers[candidates] == registers[probe]
            match_counts = np.count_nonzero(matches, axis=(1, 2))
            selected = np.flatnonzero(match_counts >= self.similarity.least_agreement)
            selected = selected[~matches[selected, :band].all(axis=2).any(axis=1)]
            if len(selected):
                yield probe, candidates[selected[np.argsort(-match_counts[selected])]]

    def involved(self) -> pa.RecordBatch:
        """Return the entries that appear in at least one candidate pair."""
        mask = np.zeros(len(self.nodes), bool)
        for probe, candidates in self.plausible():
            mask[probe] = mask[candidates] = True
        return self.entries.filter(mask)

    def links(self) -> pa.Table:
        """Return one verified edge per cluster merge, so there are always fewer edges than entries."""
        texts = self.entries["text"].fill_null("").dictionary_encode()
        shingles = weighted_shingles(texts.dictionary, self.similarity.shingle_words)
        indices = texts.indices.to_numpy()
        odds = unique_shingle_odds(shingles)[indices]
        cutoff = self.similarity.threshold - ROUNDING_TOLERANCE
        edges = []
        for probe, candidates in self.plausible():
            for candidate in candidates[
                1 / (1 + odds[probe] + odds[candidates]) >= cutoff
            ]:
                low, high = sorted((self.roots[probe], self.roots[candidate]))
                if (
                    low != high
                    and probability_jaccard(
                        shingles, indices[probe], indices[candidate]
                    )
                    >= cutoff
                ):
                    self.roots[self.roots == high] = low
                    edges.append((high, low))
        return pa.table(
            list(np.array(edges, np.int64).reshape(-1, 2).T), ["high", "low"]
        )
