"""Token alignment between two tokenizers, for cross-vocabulary distillation or tokenizer transplantation.

Two tokens are linked if their byte ranges overlap, and a group ends at each shared token boundary. A text's
alignment has three packed fields: ``a_ids`` and ``b_ids`` as little-endian 32-bit integers, and ``steps``,
one byte per link flagging which tokens end at that link (see ``diagonals``).
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.llm import vocabularies
from tickloom.llm.arrays import (
    to_binary_array,
    flat_bytes,
    to_list_array,
    lengths_to_offsets,
    offsets_to_segment_ids,
    segment_sums,
)
from tickloom.llm.batches import Columns, annotate, iter_chunks, cache_per_worker
from tickloom.llm.diagonals import A_ENDS, B_ENDS, BOTH_END, compute_link_steps
from tickloom.operators.scaling.joins import lookup, disable_broadcast
from tickloom.session import materialize

ALIGNMENT = "struct<a_ids: binary, b_ids: binary, steps: binary>"
# Tables with up to this many id pairs are broadcast, at 17 bytes per pair. Larger tables use a join.
MAX_BROADCAST_PAIRS = 4_000_000

_CHUNK_BYTES = 1 << 20
_ID_BITS = 32
# A task flushes its partial counts when more than this many distinct pairs remain after a merge.
_PAIRS_PER_FLUSH = 2_000_000


@dataclass(frozen=True)
class Alignments:
    """Concatenated alignments for a batch of texts; ``offsets`` marks where each text's links start."""

    a_ids: np.ndarray
    b_ids: np.ndarray
    steps: np.ndarray
    offsets: np.ndarray

    @classmethod
    def unpack(cls, packed: pa.StructArray) -> "Alignments":
        (a_ids, _), (b_ids, _), steps = map(flat_bytes, packed.flatten())
        return cls(a_ids.view("<i4"), b_ids.view("<i4"), *steps)

    @property
    def pairs(self) -> np.ndarray:
        """Each link's token ids packed into one int64, with A's id in the high 32 bits."""
        a_ids, b_ids = (
            ids.repeat(np.diff(self.lasts(side), prepend=-1))
            for side, ids in self._sides
        )
        return a_ids.astype(np.int64) << _ID_BITS | b_ids

    def lasts(self, side: int) -> np.ndarray:
        """Return the index of the last link of each token on the given side."""
        return np.flatnonzero(self.steps & side)

    def notation(self) -> pa.Array:
        """Format each text's groups as a string such as ``a1,a2|b1;a3|b2,b3``."""
        a_ends_group, b_ends_group = (
            self.steps[self.lasts(side)] == BOTH_END for side, _ in self._sides
        )
        group_sizes = np.column_stack(
            [
                np.diff(np.flatnonzero(mask), prepend=-1)
                for mask in (a_ends_group, b_ends_group)
            ]
        )
        is_a = np.tile([True, False], len(group_sizes)).repeat(group_sizes.ravel())
        ids = np.empty(len(is_a), np.int32)
        ids[is_a], ids[~is_a] = self.a_ids, self.b_ids
        id_strings = pc.binary_join_element_wise(
            pa.array(np.arange(ids.max(initial=0) + 1)).cast(pa.string()), "", ","
        )
        text, starts = flat_bytes(id_strings.take(ids))
        text = text.copy()
        ends = starts[lengths_to_offsets(group_sizes.ravel())]
        text[ends[1::2] - 1], text[ends[2::2] - 1] = b"|;"
        text_offsets = ends[
            2 * lengths_to_offsets(self.steps == BOTH_END)[self.offsets]
        ]
        return pc.binary_slice(to_binary_array(text, text_offsets), 0, -1).view(
            pa.string()
        )

    @property
    def _sides(self) -> tuple[tuple[int, np.ndarray], ...]:
        return (A_ENDS, self.a_ids), (B_ENDS, self.b_ids)


def align(docs: DataFrame, tokenizer_a: str, tokenizer_b: str) -> DataFrame:
    """Add the ``alignment`` of each full text, prefixed with a space, and its token, group and link counts.

    A text has no tokens if it is null or empty, or if either tokenizer fails to round-trip it byte for byte.
    Rows are aligned independently, so null and duplicate ids are allowed. Empty input produces empty output,
    and output columns overwrite input columns of the same name. A text over one megabyte is processed in its
    own chunk and needs about 40 times its size in memory.
    """
    loaders = [
        cache_per_worker(docs.sparkSession, vocabularies.make_tokenizer_loader(path))
        for path in (tokenizer_a, tokenizer_b)
    ]
    output_ddl = f"alignment {ALIGNMENT}, n_a bigint, n_b bigint, n_groups bigint, n_links bigint"
    return annotate(
        docs,
        lambda texts: align_texts(texts, *(load() for load in loaders)),
        output_ddl,
        _CHUNK_BYTES,
    )


def align_texts(
    texts: pa.Array, a: vocabularies.TokenVocabulary, b: vocabularies.TokenVocabulary
) -> Columns:
    """Compute the output columns of ``align`` for a chunk of texts."""
    prefixed = pc.binary_join_element_wise("", texts, " ").view(pa.binary())
    encodings = [to_list_array(*vocab.encode(prefixed)) for vocab in (a, b)]
    is_valid = pc.not_equal(texts, "")
    for vocab, encoded in zip((a, b), encodings):
        decoded, starts = flat_bytes(vocab.entries.take(encoded.values))
        is_valid = pc.and_(
            is_valid,
            pc.equal(to_binary_array(decoded, starts[encoded.offsets]), prefixed),
        )

    is_valid = is_valid.to_numpy(zero_copy_only=False)
    packed = []
    counts = []
    ends = []
    for vocab, encoded in zip((a, b), encodings):
        ids = encoded.filter(is_valid).flatten().to_numpy()
        counts.append(encoded.value_lengths().to_numpy() * is_valid)
        packed.append(
            to_binary_array(ids.view(np.uint8), 4 * lengths_to_offsets(counts[-1]))
        )
        ends.append(
            pc.binary_length(vocab.entries).to_numpy()[ids].cumsum(dtype=np.int32)
        )
    steps = compute_link_steps(*ends)
    offsets = np.append(0, np.flatnonzero(steps & A_ENDS) + 1)[
        lengths_to_offsets(counts[0])
    ]
    alignment = pa.StructArray.from_arrays(
        [*packed, to_binary_array(steps, offsets)], ["a_ids", "b_ids", "steps"]
    )
    n_a, n_b, n_links = *counts, np.diff(offsets)
    return {
        "alignment": alignment,
        "n_a": n_a,
        "n_b": n_b,
        "n_groups": n_a + n_b - n_links,
        "n_links": n_links,
    }


def count_token_pairs(aligned: DataFrame) -> DataFrame:
    """Count links per ``(a_id, b_id)`` and flag the most frequent pair for each ``b_id`` as ``is_best``.

    All tied pairs are flagged. Counts are pre-aggregated per task so frequent pairs do not become hot keys.
    """

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = pa.table(
            {"values": pa.array([], pa.int64()), "counts": pa.array([], pa.int64())}
        )
        for _, packed in iter_chunks(batches, 4 * _CHUNK_BYTES, "alignment"):
            chunk_counts = pa.Table.from_struct_array(
                pc.value_counts(Alignments.unpack(packed).pairs)
            )
            buffer = pa.concat_tables([buffer, chunk_counts])
            if (
                len(buffer) > 2 * _PAIRS_PER_FLUSH
                and len(buffer := _merge_counts(buffer)) > _PAIRS_PER_FLUSH
            ):
                yield from buffer.to_batches()
                buffer = buffer.schema.empty_table()
        yield from _merge_counts(buffer).to_batches()

    pair = F.col("values")
    ids = F.shiftright(pair, _ID_BITS).cast("int").alias("a_id"), (
        pair % 2**_ID_BITS
    ).cast("int").alias("b_id")
    partial_counts = aligned.select("alignment").mapInArrow(
        count_partition, "values bigint, counts bigint"
    )
    totals = partial_counts.groupBy(*ids).agg(F.sum("counts").alias("count"))
    return totals.withColumn(
        "is_best", F.col("count") == F.max("count").over(Window.partitionBy("b_id"))
    )


def with_support(
    aligned: DataFrame, counts: DataFrame, max_broadcast: int = MAX_BROADCAST_PAIRS
) -> DataFrame:
    """Add link frequency statistics and ``groups``, using ``counts``, a stored result of ``count_token_pairs``.

    ``count_sum`` is the sum of the pair counts over a text's links, and ``n_best`` is the number of links whose
    pair is the most frequent for its B token. Pairs missing from ``counts`` contribute zero. ``groups`` is
    formatted as ``a1,a2|b1;a3|b2,b3``. A text without tokens gets zeros and an empty string.
    """
    join_key = (
        F.shiftleft(F.col("a_id").cast("long"), _ID_BITS) + F.col("b_id")
    ).alias("pair")
    table = counts.select(join_key, "count", "is_best")
    if table.count() > max_broadcast:
        return _join_support(aligned, table)
    collected = table.toArrow()
    get_lookup = cache_per_worker(
        aligned.sparkSession,
        partial(_PairLookup, *(column.to_numpy() for column in collected.columns)),
    )

    def compute_support(packed: pa.StructArray) -> Columns:
        alignments = Alignments.unpack(packed)
        return get_lookup().support(alignments) | {"groups": alignments.notation()}

    return annotate(
        aligned,
        compute_support,
        "n_best bigint, count_sum bigint, groups string",
        2 * _CHUNK_BYTES,
        "alignment",
    )


class _PairLookup:
    def __init__(self, pairs: np.ndarray, counts: np.ndarray, is_best: np.ndarray):
        self._index = pd.Index(pairs)
        self._columns = {
            "n_best": np.append(is_best, False),
            "count_sum": np.append(counts, 0),
        }

    def support(self, alignments: Alignments) -> Columns:
        indices = self._index.get_indexer(alignments.pairs)
        return {
            name: segment_sums(values[indices], alignments.offsets)
            for name, values in self._columns.items()
        }


def _join_support(aligned: DataFrame, table: DataFrame) -> DataFrame:
    """Compute ``with_support`` by joining on each text's distinct pairs, relying on Spark to split skewed keys."""

    def count_pairs_per_row(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk, packed in iter_chunks(batches, _CHUNK_BYTES, "alignment"):
            alignments = Alignments.unpack(packed)
            links = pa.table(
                {
                    "key": chunk["key"].take(
                        offsets_to_segment_ids(alignments.offsets)
                    ),
                    "pair": alignments.pairs,
                }
            )
            yield from links.group_by(["key", "pair"], use_threads=False).aggregate(
                [([], "count_all")]
            ).to_batches()

    passthrough = aligned.drop("groups", "n_best", "count_sum")
    keyed = materialize(
        passthrough.select(
            F.struct("*").alias("row"), F.monotonically_increasing_id().alias("key")
        )
    )
    links = keyed.select("key", "row.alignment").mapInArrow(
        count_pairs_per_row, "key long, pair long, count_all long"
    )
    occurrences = F.col("count_all")
    support = (
        lookup(disable_broadcast(links), table, "pair")
        .groupBy("key")
        .agg(
            F.sum(F.when(F.col("is_best"), occurrences)).alias("n_best"),
            F.sum(occurrences * F.col("count")).alias("count_sum"),
        )
    )
    joined = (
        keyed.join(support, "key", "left")
        .fillna(0)
        .select("row.*", "n_best", "count_sum")
    )
    return annotate(
        joined,
        lambda packed: {"groups": Alignments.unpack(packed).notation()},
        "groups string",
        column="alignment",
    )


def _merge_counts(counts: pa.Table) -> pa.Table:
    totals = counts.group_by("values", use_threads=False).aggregate([("counts", "sum")])
    return totals.rename_columns(counts.column_names)
