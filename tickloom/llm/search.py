"""Exact top-k BM25 search over a sharded inverted index.

Documents are indexed within their input partition, without a shuffle. The document count, mean length and
each term's document frequency are computed globally, so scores are comparable across shards and merging
the per-shard top k gives the global top k. Shards are searched in progressively larger waves, each starting
from the score thresholds reached by the previous waves.

Queries are neither broadcast nor replicated in a shuffle: each shard reads them in blocks from a table in
the shared directory.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count, pairwise, takewhile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.dataset
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.llm.arrays import (
    flatten_lists,
    to_list_array,
    lengths_to_offsets,
    offsets_to_segment_ids,
)
from tickloom.llm.batches import Columns, ddl_to_arrow_schema, iter_chunks, map_chunks
from tickloom.llm.scratch import scratch, materialize_result
from tickloom.llm.wand import Shard
from tickloom.llm.words import split_terms
from tickloom.operators.scaling.joins import lookup, disable_broadcast

SHARD_POSTINGS, SHARD_DOCS = 4_000_000, 50_000
QUERY_BLOCK_SIZE = 1024
WAVE_GROWTH_FACTOR = 8

INDEX_SCHEMA = """shard long, n_docs long, n_words long, doc_ids array<long>, lengths array<long>,
    terms array<long>, frequencies array<int>, docs binary, counts binary"""
HITS_SCHEMA = "query_id long, doc_id long, score double"


@dataclass(frozen=True)
class BM25:
    """BM25 scoring. A document's score is the sum, over the query's distinct terms, of

    ``ln(1 + (N - df + 0.5) / (df + 0.5)) * tf * (k1 + 1) / (tf + k1 * (1 - b + b * length / mean length))``.
    """

    k1: float = 1.2
    b: float = 0.75

    def impacts(
        self,
        term_freqs: np.ndarray,
        doc_indices: np.ndarray,
        relative_lengths: np.ndarray,
    ) -> np.ndarray:
        values = (self.k1 * (1 - self.b + self.b * relative_lengths))[doc_indices]
        values += term_freqs
        np.divide(term_freqs, values, out=values)
        values *= self.k1 + 1
        return values

    def grains(self, weights: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return, per query, the unit in the last place (ULP) of an upper bound on any sum of its term bounds."""
        return np.spacing(
            4
            * (self.k1 + 1)
            * np.maximum.reduceat(weights, offsets[:-1])
            * np.diff(offsets)
        )


def build_index(docs: DataFrame) -> DataFrame:
    """Build a full-text inverted index with one row per size-bounded shard. Persist it before searching.

    Terms are lowercase words without ASCII punctuation, identified by a 64-bit hash. A null or empty text is
    a document with no terms. Duplicate rows are indexed as separate documents; rows with a null id are
    dropped because results could not identify them. Other columns are ignored.
    """
    schema = ddl_to_arrow_schema(INDEX_SCHEMA)

    def index_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        builder = _ShardBuilder()
        for rows, texts in iter_chunks(batches):
            builder.add(rows["doc_id"].to_numpy(), texts)
            if builder.n_postings >= SHARD_POSTINGS or builder.n_docs >= SHARD_DOCS:
                yield pa.RecordBatch.from_pydict(builder.finish(), schema)
                builder = _ShardBuilder()
        if builder.n_docs:
            yield pa.RecordBatch.from_pydict(builder.finish(), schema)

    return (
        docs.select(F.col("doc_id").cast("long"), "text")
        .dropna(subset="doc_id")
        .mapInArrow(index_partition, INDEX_SCHEMA)
    )


def search(
    index: DataFrame, queries: DataFrame, k: int = 10, scoring: BM25 = BM25()
) -> DataFrame:
    """Return the top ``k`` hits (``query_id``, ``rank``, ``doc_id``, ``score``) per query (``query_id``, ``text``).

    Ties are broken by ascending id. A document must match at least one term, so a null or empty query, or an
    empty index, returns no rows. Rows with the same ``query_id``, including null, are merged into one query
    with the union of their terms. Scores are double precision and do not depend on how the index is sharded.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = index.sparkSession
    n_shards, n_docs, n_words = index.agg(
        F.count("*"), F.sum("n_docs"), F.sum("n_words")
    ).first()
    top_hits = spark.createDataFrame(
        ddl_to_arrow_schema(HITS_SCHEMA + ", rank int").empty_table()
    )
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id")
    with scratch(spark, "search") as materialize:
        weighted_queries = materialize(
            _compute_query_weights(queries, index, n_docs or 0)
        )
        for shard_filter in (
            shard_range_filters(index, n_shards, spark.sparkContext.defaultParallelism)
            if n_words
            else []
        ):
            thresholds = top_hits.filter(F.col("rank") == k).selectExpr(
                "query_id", "score AS threshold", "doc_id AS holder"
            )
            wave_queries = materialize(
                weighted_queries.join(thresholds, "query_id", "left").fillna(
                    0, ["threshold", "holder"]
                )
            )
            search_partition = partial(
                _search_shards, wave_queries.inputFiles(), k, scoring, n_words / n_docs
            )
            hits = index.filter(shard_filter).mapInArrow(search_partition, HITS_SCHEMA)
            ranked = hits.union(top_hits.drop("rank")).withColumn(
                "rank", F.row_number().over(rank_window)
            )
            top_hits = materialize(ranked.filter(F.col("rank") <= k))
        return materialize_result(
            top_hits.select("query_id", "rank", "doc_id", "score"), "search-results"
        )


def shard_range_filters(
    index: DataFrame, n_shards: int, initial_size: int
) -> list[Column]:
    """Return one filter per wave, selecting ``initial_size`` shards and then progressively more.

    The filters are range predicates, so scans can skip the other shards.
    """
    sizes = takewhile(
        lambda size: size < n_shards,
        (initial_size * WAVE_GROWTH_FACTOR**wave for wave in count()),
    )
    if not (quantiles := [(size - 0.5) / n_shards for size in sizes]):
        return [F.lit(True)]
    shard = F.col("shard")
    bounds = index.agg(F.approx_percentile(shard, quantiles, 100_000)).first()[0]
    return [
        shard <= bounds[0],
        *((shard > low) & (shard <= high) for low, high in pairwise(bounds)),
        shard > bounds[-1],
    ]


class _ShardBuilder:
    """Accumulates a shard's postings one chunk at a time."""

    def __init__(self):
        self.n_docs = self.n_postings = self._n_entries = 0
        self._parts = {
            name: []
            for name in ("doc_ids", "lengths", "hashes", "entries", "docs", "counts")
        }

    def add(self, doc_ids: np.ndarray, texts: pa.Array) -> None:
        words = split_terms(texts)
        pairs, term_freqs = np.unique(
            words.ids * np.int64(len(texts)) + offsets_to_segment_ids(words.offsets),
            return_counts=True,
        )
        term_indices, doc_indices = np.divmod(pairs, len(texts))
        postings = (
            part.astype(np.int32)
            for part in (
                term_indices + self._n_entries,
                doc_indices + self.n_docs,
                term_freqs,
            )
        )
        new_parts = (doc_ids.copy(), words.counts, words.hashes(), *postings)
        for parts, part in zip(self._parts.values(), new_parts, strict=True):
            parts.append(part)
        self.n_docs += len(texts)
        self.n_postings += len(pairs)
        self._n_entries += len(words.vocabulary)

    def finish(self) -> Columns:
        """Build the shard's index row.

        Documents are numbered by length, so adjacent ones have similar impacts and block-max bounds are tight.
        """
        doc_ids, lengths, hashes, term_indices, doc_indices, term_freqs = (
            np.concatenate(self._parts.pop(name)) for name in list(self._parts)
        )
        length_order = np.argsort(lengths, kind="stable")
        terms, entry_to_term = np.unique(hashes.view(np.int64), return_inverse=True)
        term_indices = entry_to_term.astype(np.int32)[term_indices]
        doc_indices = np.argsort(length_order).astype(np.int32)[doc_indices]
        order = np.argsort(term_indices * np.int64(self.n_docs) + doc_indices)
        list_columns = {
            "doc_ids": doc_ids[length_order],
            "lengths": lengths[length_order],
            "terms": terms,
            "frequencies": np.bincount(term_indices).astype(np.int32),
        }
        return {
            "shard": [hash((int(doc_ids[0]), self.n_postings))],
            "n_docs": [self.n_docs],
            "n_words": [lengths.sum()],
            **{
                name: to_list_array(values, [0, len(values)])
                for name, values in list_columns.items()
            },
            "docs": [_compress(doc_indices[order])],
            "counts": [_compress(term_freqs[order])],
        }


def _compress(values: np.ndarray) -> bytes:
    """Byte-shuffle and compress 32-bit integers. The high bytes of small values compress to almost nothing."""
    return pa.compress(
        values.view(np.uint8).reshape(-1, 4).T.tobytes(), "zstd", asbytes=True
    )


def _decompress(compressed: pa.BinaryScalar, size: int) -> np.ndarray:
    byte_planes = np.frombuffer(
        pa.decompress(compressed.as_buffer(), 4 * size, "zstd"), np.uint8
    )
    return byte_planes.reshape(4, -1).T.ravel().view(np.int32)


def _compute_query_weights(
    queries: DataFrame, index: DataFrame, n_docs: int
) -> DataFrame:
    """Return each query's ``terms`` that occur in the corpus, with their global IDF ``weights``."""

    def extract_terms(rows: pa.RecordBatch, texts: pa.Array) -> Columns:
        words = split_terms(texts)
        row_indices, term_indices = np.divmod(
            np.unique(offsets_to_segment_ids(words.offsets) << 32 | words.ids), 1 << 32
        )
        return {
            "query_id": rows["query_id"].take(row_indices),
            "term": words.hashes().view(np.int64)[term_indices],
        }

    texts = queries.select(F.col("query_id").cast("long"), "text")
    query_terms = map_chunks(texts, extract_terms, "query_id long, term long")
    index_terms = index.select(
        F.inline(F.arrays_zip(F.col("terms").alias("term"), "frequencies"))
    )
    doc_freq = F.sum("frequencies")
    idf = F.log1p((n_docs - doc_freq + 0.5) / (doc_freq + 0.5))
    weighted_terms = lookup(
        query_terms,
        disable_broadcast(index_terms.groupBy("term").agg(idf.alias("weight"))),
        "term",
    )
    grouped = weighted_terms.groupBy("query_id").agg(
        F.sort_array(F.collect_set(F.struct("term", "weight"))).alias("parts")
    )
    return grouped.select(
        "query_id",
        F.col("parts.term").alias("terms"),
        F.col("parts.weight").alias("weights"),
    )


def _search_shards(
    query_files: list[str],
    k: int,
    scoring: BM25,
    mean_length: float,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_struct_array():
            shard = _open_shard(row, scoring, mean_length)
            for file in query_files:
                for block in pyarrow.dataset.dataset(file).to_batches(
                    batch_size=QUERY_BLOCK_SIZE, use_threads=False
                ):
                    if len(block):
                        yield _search_block(shard, block, k, scoring)


def _open_shard(row: pa.StructScalar, scoring: BM25, mean_length: float) -> Shard:
    doc_ids, lengths, terms, doc_freqs = (
        row[name].values.to_numpy()
        for name in ("doc_ids", "lengths", "terms", "frequencies")
    )
    offsets = lengths_to_offsets(doc_freqs)
    doc_indices, term_freqs = (
        _decompress(row[name], offsets[-1]) for name in ("docs", "counts")
    )
    impacts = scoring.impacts(term_freqs, doc_indices, lengths / mean_length)
    scales = scoring.impacts(
        np.ones_like(lengths), np.arange(len(lengths)), lengths / mean_length
    )
    return Shard(doc_ids, terms, offsets, doc_indices, term_freqs, impacts, scales)


def _search_block(
    shard: Shard, queries: pa.RecordBatch, k: int, scoring: BM25
) -> pa.RecordBatch:
    weights, offsets = flatten_lists(queries["weights"])
    term_indices = (
        pc.index_in(queries["terms"].flatten(), pa.array(shard.terms))
        .fill_null(-1)
        .to_numpy()
    )
    in_shard = term_indices >= 0
    split_points = lengths_to_offsets(in_shard)[offsets[1:-1]]
    terms_and_weights = np.split(
        term_indices[in_shard].astype(np.int64), split_points
    ), np.split(weights[in_shard], split_points)
    query_args = zip(
        *terms_and_weights,
        queries["threshold"].to_pylist(),
        scoring.grains(weights, offsets),
        strict=True,
    )
    doc_ids, scores = zip(
        *(
            shard.top(terms, idfs, k, threshold, ulp)
            for terms, idfs, threshold, ulp in query_args
        ),
        strict=True,
    )
    query_indices = np.arange(len(doc_ids)).repeat(
        [len(hit_ids) for hit_ids in doc_ids]
    )
    doc_ids, scores = np.concatenate(doc_ids), np.concatenate(scores)
    # A tie with the current k-th hit needs a smaller id, or every shard would return its duplicates of a common text.
    is_competitive = (scores > queries["threshold"].to_numpy()[query_indices]) | (
        doc_ids < queries["holder"].to_numpy()[query_indices]
    )
    hits = pa.record_batch(
        {
            "query_id": queries["query_id"].take(query_indices),
            "doc_id": doc_ids,
            "score": scores,
        }
    )
    return hits.filter(is_competitive)
