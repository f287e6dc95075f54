"""Store token ids as Arrow IPC stream files of fixed-length sequences that a trainer can memory-map.

Documents are concatenated in ``doc_id`` order, each followed by an end-of-document token. Each row of a file
is one sequence: ``input_ids`` and ``mask`` (false for the padding after a file's last document) are fixed-size
lists, and ``doc_ids`` and ``doc_ends`` record which documents end in the sequence and where. The folder's
``manifest`` table lists the files in order. Each task attempt writes to unique file names and only successful
attempts are recorded in the manifest, so executor failures leave no partial files in the dataset.
"""

import uuid
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, groupby, pairwise
from operator import itemgetter
from pathlib import Path
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickloom.llm.arrays import (
    to_binary_array,
    flatten_lists,
    to_list_array,
    offsets_to_segment_ids,
)
from tickloom.llm.batches import ddl_to_arrow_schema, iter_chunks, cache_per_worker
from tickloom.llm.scratch import scratch, materialize_at
from tickloom.llm.text_encoder import TextEncoder
from tickloom.session import get_shuffle_partitions

MANIFEST_SCHEMA = "shard int, part int, file string, n_sequences long, n_tokens long"
DOCUMENTS_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"
# About 140 MB of 16-bit ids and their masks.
TOKENS_PER_FILE = 1 << 26

# A batch of consecutive documents: (document ids, concatenated token ids, token count per document).
EncodedBatch = tuple[pa.Array, np.ndarray, np.ndarray]


def write_tokens(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    sequence_length: int = 2048,
    tokens_per_file: int = TOKENS_PER_FILE,
) -> DataFrame:
    """Tokenize ``docs`` into files in ``folder``, one shard per ``doc_id`` range, and return the manifest.

    A shard rolls over to a new file every ``tokens_per_file`` tokens, but never within a document. A file
    therefore exceeds that size by less than the length of its last document, regardless of the partition count.

    A null or empty text is encoded as just ``end_id``, and a long text spans multiple sequences. Null ids
    sort last; rows with duplicate ids are all written, ordered by text hash. Other columns are ignored, and
    empty input produces an empty manifest. The folder must not already contain a manifest.
    """
    if min(sequence_length, tokens_per_file) < 1:
        raise ValueError("sequences and files must hold at least one id")
    spark, folder = docs.sparkSession, _qualify_path(docs.sparkSession, folder)
    get_encoder = cache_per_worker(
        spark, partial(TextEncoder, Path(tokenizer_file).read_text(encoding="utf-8"))
    )
    manifest_schema = ddl_to_arrow_schema(MANIFEST_SCHEMA)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[EncodedBatch]:
        for rows, texts in iter_chunks(batches, 4 << 20):
            token_ids, offsets = get_encoder().encode(texts)
            yield rows["doc_id"], np.insert(token_ids, offsets[1:], end_id), np.diff(
                offsets
            ) + 1

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, (filesystem, path) = TaskContext.get().partitionId(), _locate(folder)
        for part, (_, chunks) in enumerate(
            groupby(_split_by_file(encode(batches), tokens_per_file), itemgetter(0))
        ):
            packer = SequencePacker(
                sequence_length, max(get_encoder().largest_id, end_id)
            )
            name = f"shard-{shard:06}-{part:04}-{uuid.uuid4().hex}.arrows"
            filesystem.create_dir(path)
            with filesystem.open_output_stream(
                f"{path}/{name}"
            ) as sink, pa.ipc.new_stream(sink, packer.schema) as writer:
                for _, documents in chunks:
                    writer.write_batch(packer.add(*documents))
                writer.write_batch(packer.finish())
            yield pa.record_batch(
                [[shard], [part], [name], [packer.n_sequences], [packer.n_tokens]],
                schema=manifest_schema,
            )

    sort_keys = [F.col("doc_id").asc_nulls_last(), F.xxhash64("text")]
    partitioned = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange(
        *sort_keys
    )
    with scratch(spark, "token-files") as materialize:
        files = materialize(
            partitioned.sortWithinPartitions(*sort_keys).mapInArrow(
                write_shard, MANIFEST_SCHEMA
            )
        )
        token_offset = F.sum("n_tokens").over(Window.orderBy("shard", "part")) - F.col(
            "n_tokens"
        )
        return materialize_at(
            files.withColumn("start", token_offset), f"{folder}/manifest"
        )


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per document: ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers, including the end-of-document token. Padding is excluded.
    """
    folder, schema = _qualify_path(spark, folder), ddl_to_arrow_schema(DOCUMENTS_SCHEMA)

    def read_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            start = entry["start"]
            for doc_ids, token_ids, offsets in _unpack_documents(
                _open(f"{folder}/{entry['file']}")
            ):
                packed = to_binary_array(
                    token_ids.astype("<u4").view(np.uint8), 4 * offsets
                )
                yield pa.record_batch(
                    [doc_ids, start + offsets[:-1], np.diff(offsets), packed],
                    schema=schema,
                )
                start += len(token_ids)

    manifest = spark.read.parquet(f"{folder}/manifest")
    return manifest.repartition(get_shuffle_partitions(spark)).mapInArrow(
        read_files, DOCUMENTS_SCHEMA
    )


class SequenceFile:
    """Random-access reader for the sequences in one file. Local files are memory-mapped and read zero-copy."""

    def __init__(self, path: str):
        self._batches = list(_open(path))
        self._ends = np.cumsum([len(batch) for batch in self._batches])

    def __len__(self) -> int:
        return int(self._ends[-1])

    def __getitem__(self, number: int) -> tuple[pa.Array, pa.Array]:
        """Return the token ids and mask of the sequence at index ``number``."""
        number = range(len(self))[number]
        batch_index = np.searchsorted(self._ends, number, "right")
        batch = self._batches[batch_index]
        index_from_end = number - self._ends[batch_index]
        return (
            batch["input_ids"][index_from_end].values,
            batch["mask"][index_from_end].values,
        )


class SequencePacker:
    """Packs a stream of documents into fixed-length sequences, buffering only the last incomplete one."""

    def __init__(self, length: int, max_token_id: int):
        self._length = length
        self._ids = np.empty(0, np.uint16 if max_token_id < 2**16 else np.uint32)
        self._doc_ids = pa.array([], pa.int64())
        self._ends = np.empty(0, np.int64)
        self.n_sequences = self.n_tokens = 0
        self.schema = pa.schema(
            {
                "input_ids": pa.list_(pa.from_numpy_dtype(self._ids.dtype), length),
                "mask": pa.list_(pa.bool_(), length),
                "doc_ids": pa.list_(pa.int64()),
                "doc_ends": pa.list_(pa.int32()),
            }
        )

    def add(
        self, doc_ids: pa.Array, token_ids: np.ndarray, lengths: np.ndarray
    ) -> pa.RecordBatch:
        """Append documents to the buffer and return any completed sequences."""
        self._ends = np.concatenate([self._ends, len(self._ids) + np.cumsum(lengths)])
        self._doc_ids = pa.concat_arrays([self._doc_ids, doc_ids])
        self._ids = np.concatenate([self._ids, token_ids.astype(self._ids.dtype)])
        return self._release(len(self._ids) // self._length * self._length)

    def finish(self) -> pa.RecordBatch:
        """Flush any remaining tokens as a zero-padded sequence."""
        return self._release(len(self._ids))

    def _release(self, n_tokens: int) -> pa.RecordBatch:
        token_ids = np.pad(self._ids[:n_tokens], (0, -n_tokens % self._length))
        mask = np.pad(np.ones(n_tokens, bool), (0, len(token_ids) - n_tokens))
        doc_offsets = np.searchsorted(
            self._ends, np.arange(0, len(token_ids) + 1, self._length), "right"
        )
        n_docs = doc_offsets[-1]
        columns = [
            pa.FixedSizeListArray.from_arrays(pa.array(token_ids), self._length),
            pa.FixedSizeListArray.from_arrays(pa.array(mask), self._length),
            to_list_array(self._doc_ids[:n_docs], doc_offsets),
            to_list_array(
                ((self._ends[:n_docs] - 1) % self._length + 1).astype(np.int32),
                doc_offsets,
            ),
        ]
        self._ids, self._doc_ids, self._ends = (
            self._ids[n_tokens:],
            self._doc_ids[n_docs:],
            self._ends[n_docs:] - n_tokens,
        )
        self.n_sequences += len(token_ids) // self._length
        self.n_tokens += n_tokens
        return pa.record_batch(columns, schema=self.schema)


def _split_by_file(
    batches: Iterable[EncodedBatch], tokens_per_file: int
) -> Iterator[tuple[int, EncodedBatch]]:
    """Yield ``(bucket, documents)`` pairs, bucketing documents by token start offset // ``tokens_per_file``."""
    token_offset = 0
    for doc_ids, token_ids, lengths in batches:
        offsets = np.append(0, np.cumsum(lengths, dtype=np.int64))
        buckets = (token_offset + offsets[:-1]) // tokens_per_file
        for start, stop in pairwise(
            np.flatnonzero(np.diff(buckets, prepend=-1, append=-1))
        ):
            yield buckets[start], (
                doc_ids[start:stop],
                token_ids[offsets[start] : offsets[stop]],
                lengths[start:stop],
            )
        token_offset += len(token_ids)


def _qualify_path(spark: SparkSession, folder: str) -> str:
    """Return ``folder`` as a fully qualified URI, so Spark and Arrow resolve it to the same file system."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return (
        path.getFileSystem(spark._jsc.hadoopConfiguration())
        .makeQualified(path)
        .toString()
    )


def _locate(location: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(
        location if location.startswith("/") else quote(location, safe="/:@")
    )


def _open(location: str) -> Iterator[pa.RecordBatch]:
    filesystem, path = _locate(location)
    is_local = isinstance(filesystem, fs.LocalFileSystem)
    with (
        pa.memory_map(path) if is_local else filesystem.open_input_stream(path)
    ) as source:
        yield from pa.ipc.open_stream(source)


def _unpack_documents(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Yield the document ids, token ids and offsets of the documents that end in each batch."""
    remainder = np.empty(0, np.uint32)
    for batch in batches:
        doc_ends, list_offsets = flatten_lists(batch["doc_ends"])
        length = batch["input_ids"].type.list_size
        offsets = np.append(
            0, len(remainder) + offsets_to_segment_ids(list_offsets) * length + doc_ends
        )
        token_ids = np.append(
            remainder,
            batch["input_ids"].flatten().filter(batch["mask"].flatten()).to_numpy(),
        )
        yield batch["doc_ids"].flatten(), token_ids[: offsets[-1]], offsets
        remainder = token_ids[offsets[-1] :]
