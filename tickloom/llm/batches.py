"""Helpers for applying vectorized functions to DataFrame texts in size-limited Arrow chunks."""

from collections.abc import Callable, Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickloom.llm.arrays import bounded_slices

CHUNK_BYTES = 2 << 20

Columns = Mapping[str, np.ndarray | pa.Array | list]


def iter_chunks(
    batches: Iterable[pa.RecordBatch],
    max_bytes: int = CHUNK_BYTES,
    column: str = "text",
) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Yield consecutive batch slices and their ``column`` values, with at most ``max_bytes`` of values each.

    The column must contain strings, lists of 32-bit numbers, or structs of binary fields. Nulls count as
    empty, and an oversized value gets its own chunk.
    """
    for batch in batches:
        if pa.types.is_list(batch[column].type):
            values = batch[column]
            sizes = 4 * values.value_lengths().fill_null(0).to_numpy()
        elif pa.types.is_struct(batch[column].type):
            values = batch[column]
            sizes = sum(
                pc.binary_length(field).fill_null(0).to_numpy()
                for field in values.flatten()
            )
        else:
            values = batch[column].cast(pa.string()).fill_null("")
            sizes = pc.binary_length(values).to_numpy()
        for start, stop in bounded_slices(sizes + 1, max_bytes):
            yield batch[start:stop], values[start:stop]


def cache_per_worker[T](
    spark: SparkSession, factory: Callable[[], T]
) -> Callable[[], T]:
    """Broadcast ``factory`` and return a getter that calls it once per Python worker and caches the result."""
    broadcast = spark.sparkContext.broadcast({"make": cloudpickle.dumps(factory)})

    def get_or_create() -> T:
        if "made" not in broadcast.value:
            broadcast.value["made"] = cloudpickle.loads(broadcast.value["make"])()
        return broadcast.value["made"]

    return get_or_create


def ddl_to_arrow_schema(ddl: str) -> pa.Schema:
    """Convert a DDL string to the Arrow schema Spark expects."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def map_chunks(
    docs: DataFrame,
    func: Callable[[pa.RecordBatch, pa.Array], Columns],
    ddl: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``func(chunk, texts)`` to each chunk and return the results as a DataFrame with schema ``ddl``."""
    schema = ddl_to_arrow_schema(ddl)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk, texts in iter_chunks(batches, chunk_bytes):
            yield pa.RecordBatch.from_pydict(func(chunk, texts), schema)

    return docs.mapInArrow(process_partition, ddl)


def annotate(
    docs: DataFrame,
    func: Callable[[pa.Array], Columns],
    ddl: str,
    chunk_bytes: int = CHUNK_BYTES,
    column: str = "text",
) -> DataFrame:
    """Add the columns in ``ddl`` by applying ``func`` to chunks of ``column``; it must return one result per row."""
    added = StructType.fromDDL(ddl)
    schema = ddl_to_arrow_schema(ddl)
    docs = docs.drop(*added.names)
    # Rename passthrough columns by position, since mapInArrow cannot handle dotted or duplicate names.
    renamed = docs.toDF(
        *(name if name == column else f"_{i}" for i, name in enumerate(docs.columns))
    )

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk, values in iter_chunks(batches, chunk_bytes, column):
            computed = pa.RecordBatch.from_pydict(func(values), schema)
            yield pa.RecordBatch.from_arrays(
                chunk.columns + computed.columns, chunk.column_names + added.names
            )

    annotated = renamed.mapInArrow(
        process_partition, StructType(renamed.schema.fields + added.fields)
    )
    return annotated.toDF(*docs.columns, *added.names)
