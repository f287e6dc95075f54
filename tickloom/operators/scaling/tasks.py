"""Helpers for running NumPy functions on bounded-size groups when Spark has no equivalent expression."""

from collections.abc import Callable, Mapping, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickloom.functions.series import Series
from tickloom.session import get_shuffle_partitions

Columns = Mapping[str, Any]

TASK_ROWS_SETTING = "spark.tickloom.taskRows"
_DEFAULT_TASK_ROWS = 250_000


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the target number of rows for one task to hold in memory."""
    return int(spark.conf.get(TASK_ROWS_SETTING, str(_DEFAULT_TASK_ROWS)))


def get_task_count(spark: SparkSession, total: int) -> int:
    """Return the shuffle partition count, increased if needed to sort ``total`` rows in memory."""
    return max(get_shuffle_partitions(spark), -(-total // get_rows_per_task(spark)))


def partition_bounded(rows: DataFrame, total: int, *keys: str) -> DataFrame:
    """Repartition up to ``total`` rows by ``keys``, scaling the partition count to bound partition size.

    Adaptive query execution (AQE) can coalesce the partitions of an aggregate or a window, but never split them.
    """
    num_tasks = get_task_count(rows.sparkSession, total)
    return (
        rows.repartition(num_tasks, *keys)
        if num_tasks > get_shuffle_partitions(rows.sparkSession)
        else rows.repartition(*keys)
    )


def repartition_by_keys(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` across all shuffle partitions ahead of compute-heavy work on small data.

    Without an explicit partition count, AQE would coalesce these partitions because of their small size.
    """
    return rows.repartition(get_shuffle_partitions(rows.sparkSession), *keys)


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table], Columns | None],
    schema: str,
    partitioned: bool = False,
) -> DataFrame:
    """Apply ``func`` to each group and return the group keys with the columns it produces.

    Scalars are repeated on every output row of the group; returning ``None`` produces no rows. Set
    ``partitioned`` if ``rows`` is already partitioned by the keys to avoid a shuffle.
    """
    output_schema = _extend_schema(rows.select(*keys).schema, schema)
    arrow_schema = to_arrow_schema(output_schema)

    def process_group(group: pa.Table) -> pa.Table:
        columns = func(group)
        if columns is None:
            return arrow_schema.empty_table()
        num_rows = max(
            (len(value) for value in columns.values() if not _is_scalar(value)),
            default=1,
        )
        return _with_columns(
            group.select(keys).take(np.zeros(num_rows, int)), columns, arrow_schema
        )

    return (
        (rows if partitioned else repartition_by_keys(rows, *keys))
        .groupBy(*keys)
        .applyInArrow(process_group, output_schema)
    )


def scan_series(
    rows: DataFrame, series: Series, func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to each series in time order and append the columns it returns."""
    output_schema = _extend_schema(rows.schema, schema)
    arrow_schema = to_arrow_schema(output_schema)
    sort_keys = [(name, "ascending") for name in series.order]

    def process_group(group: pa.Table) -> pa.Table:
        sorted_group = group.sort_by(sort_keys)
        return _with_columns(sorted_group, func(sorted_group), arrow_schema)

    return rows.groupBy(*series.keys).applyInArrow(process_group, output_schema)


def as_lists(rows: pa.Table | pa.RecordBatch, *names: str) -> list[list]:
    """Convert columns to Python lists for iteration, with numeric nulls as NaN. Much faster than ``to_pylist``."""
    return [rows[name].to_numpy(zero_copy_only=False).tolist() for name in names]


def as_matrix(group: pa.Table, name: str) -> np.ndarray:
    """Convert a column of equal-length arrays to a matrix with one row per table row."""
    values = group[name].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return values.reshape(group.num_rows, -1)


def _extend_schema(schema: StructType, extra_fields_ddl: str) -> StructType:
    return StructType([*schema, *StructType.fromDDL(extra_fields_ddl)]).toNullable()


def _is_scalar(value: Any) -> bool:
    return value is None or np.isscalar(value)


def _as_array(value: Any, dtype: pa.DataType, size: int) -> pa.Array | pa.ChunkedArray:
    if isinstance(value, pa.Array | pa.ChunkedArray):
        return value.cast(dtype)
    return (
        pa.repeat(pa.scalar(value, dtype), size)
        if _is_scalar(value)
        else pa.array(value, dtype)
    )


def _with_columns(
    table: pa.Table, columns: Columns, arrow_schema: pa.Schema
) -> pa.Table:
    new_fields = list(arrow_schema)[table.num_columns :]
    arrays = [
        _as_array(columns[field.name], field.type, table.num_rows)
        for field in new_fields
    ]
    return pa.Table.from_arrays(table.columns + arrays, schema=arrow_schema)
