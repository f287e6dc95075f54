"""Output tables whose writes can be retried after a failure without data loss or duplicates.

A table is a directory of numbered parts, each produced by a regular Spark write. A part is committed
once Spark writes its ``_SUCCESS`` marker, so readers never see partial writes. Nothing is overwritten
or deleted. A table supports only one writer at a time.

Parts use tiered compaction: once a tier has more than ``max_parts`` parts, they are compacted into one
time-sorted part in the next tier. Older tiers are left untouched, so both the number of times a row is
rewritten and the number of parts a read opens grow logarithmically.
"""

import math
from collections.abc import Callable, Sequence
from functools import partial, reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.operators.scaling.joins import latest_per_key, lookup, semi_join
from tickloom.session import run_concurrently
from tickloom.sources.formats import PARQUET, FileFormat

_SNAPSHOT = "snapshot"
_TIER_PREFIX = "tier-"
_PART_COLUMN = "_part"
_TOMBSTONE_COLUMN = "_withdrawn"

# Filters a keyed table to the rows affected by a change. Must reference key columns only.
Scope = Callable[[DataFrame], DataFrame]


def _filter_from_earliest_start(
    rows: DataFrame, starts: DataFrame, time_col: str
) -> DataFrame:
    """Drop rows before the earliest start time. The filter is pushed down, so files with only older rows are skipped."""
    return rows.filter(F.col(time_col) >= starts.agg(F.min(time_col)).scalar())


def scope_to_keys(keys: DataFrame, time_col: str | None = None) -> Scope:
    """Return a scope that semi-joins on ``keys``. ``time_col`` optionally names a key column for file skipping."""
    return lambda rows: semi_join(
        _filter_from_earliest_start(rows, keys, time_col) if time_col else rows, keys
    )


def scope_since(starts: DataFrame, time_col: str) -> Scope:
    """Return a scope that selects each series in ``starts`` from its ``time_col`` value onward."""

    def scope(rows: DataFrame) -> DataFrame:
        join_keys = starts.drop(time_col).columns
        joined = lookup(
            _filter_from_earliest_start(rows, starts, time_col),
            starts.withColumnRenamed(time_col, "_start"),
            join_keys,
        )
        return joined.filter(F.col(time_col) >= F.col("_start")).select(*rows.columns)

    return scope


def build_range_filter(rows: DataFrame, col_name: str) -> Column:
    """Build a predicate that matches a superset of the values in an integer column of ``rows``.

    It is pushed down as a few ranges, narrow near the maximum value and wider further back, so a single
    very late row does not force a scan of everything after it.
    """
    value = F.col(col_name)
    age = rows.agg(F.max(value)).scalar().cast("double") - value
    age_buckets = rows.select(
        col_name, F.floor(F.log2(age + 1) / 2).alias("age")
    ).groupBy("age")
    bounds = age_buckets.agg(F.min(value), F.max(value)).collect()
    return reduce(
        or_, (value.between(low, high) for _, low, high in bounds), F.lit(False)
    )


def list_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob, resolved through Spark's Hadoop file system."""
    path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    statuses = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path)
    return sorted(status.getPath().toString() for status in statuses or [])


class _Part(NamedTuple):
    number: int
    label: str

    @classmethod
    def parse(cls, part_path: str) -> "_Part":
        number, label = (
            part_path.removesuffix("/_SUCCESS").rsplit("/", 1)[1].split("-", 1)
        )
        return cls(int(number), label)

    @property
    def tier(self) -> float:
        """Compaction tier. A part supersedes earlier parts in lower tiers; a snapshot supersedes all earlier parts."""
        if self.label.startswith(_TIER_PREFIX):
            return int(self.label.removeprefix(_TIER_PREFIX))
        return math.inf if self.label == _SNAPSHOT else 0


class Table:
    """Table that supports idempotent appends by label and full replacement.

    Text formats require a ``schema``; Parquet is self-describing. Passing ``arrange`` enables tiered
    compaction; the function is applied to the rows of each compacted part before they are written.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        file_format: FileFormat = PARQUET,
        schema: str | None = None,
        arrange: Callable[[DataFrame], DataFrame] | None = None,
        max_parts: int = 16,
    ):
        self.spark = spark
        self.path = path
        self._format = file_format
        self._schema = schema
        self._arrange = arrange
        self._max_parts = max_parts
        self._live: list[_Part] = []
        self._labelled: dict[str, _Part] = {}
        for marker in list_paths(spark, f"{path}/[0-9]*-*/_SUCCESS"):
            self._register(_Part.parse(marker))
        part_dirs = list_paths(spark, f"{path}/[0-9]*-*")
        self.next_number = _Part.parse(part_dirs[-1]).number + 1 if part_dirs else 0

    @property
    def exists(self) -> bool:
        """Whether any write has been committed."""
        return bool(self._live)

    @property
    def folders(self) -> list[str]:
        """Directories of the active parts."""
        return [self._folder(part) for part in self._live]

    def has(self, label: str) -> bool:
        """Return whether a write with this label has been committed."""
        return label in self._labelled

    def append(self, rows: DataFrame, label: str | None = None) -> DataFrame:
        """Append ``rows`` unless ``label`` is already committed, and return the rows stored under that label."""
        part = self._labelled.get(label) or self._write(rows, label or "rows")
        if self._arrange:
            self._merge_tiers()
        return self._read(self._folder(part))

    def append_new(
        self,
        rows: DataFrame,
        key: Sequence[str],
        label: str | None = None,
        scope: Scope | None = None,
    ) -> DataFrame:
        """Append and return the rows whose key is not yet stored. Only keys within ``scope`` are checked."""
        if self.exists:
            existing_rows = scope(self.read()) if scope else self.read()
            rows = rows.join(existing_rows, list(key), "left_anti").select(
                *rows.columns
            )
        return self.append(rows, label)

    def replace(self, rows: DataFrame) -> DataFrame:
        """Replace the table contents with ``rows`` and read them back from storage."""
        return self._read(self._folder(self._write(rows, _SNAPSHOT)))

    def read(self) -> DataFrame:
        """Read the current table contents."""
        if not self.exists:
            raise FileNotFoundError(f"nothing has been written to {self.path}")
        return self._read(*self.folders)

    def _folder(self, part: _Part) -> str:
        return f"{self.path}/{part.number:08d}-{part.label}"

    def _read(self, *part_dirs: str) -> DataFrame:
        return self._format.read(self.spark, self._schema, *part_dirs)

    def _write(self, rows: DataFrame, label: str) -> _Part:
        part = _Part(self.next_number, label)
        self.next_number += 1
        self._format.write(rows, self._folder(part))
        self._schema = self._schema or rows.schema
        self._register(part)
        return part

    def _register(self, part: _Part) -> None:
        retained_parts = (
            []
            if part.label == _SNAPSHOT
            else [prev for prev in self._live if prev.tier >= part.tier]
        )
        self._live = [*retained_parts, part]
        self._labelled[part.label] = part

    def _merge_tiers(self) -> None:
        while (
            len(
                parts := [
                    part for part in self._live if part.tier == self._live[-1].tier
                ]
            )
            > self._max_parts
        ):
            self._write(
                self._arrange(self._read(*map(self._folder, parts))),
                f"{_TIER_PREFIX}{parts[0].tier + 1}",
            )


class KeyedTable:
    """Merge-on-read table. Writes append only changes, and reads return the latest row for each key.

    If a ``version`` column is given, the highest version takes precedence over the latest write, which
    makes the result independent of write order.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        version: str = _PART_COLUMN,
        max_parts: int = 16,
    ):
        self._log = Table(
            spark, path, arrange=self._newest_in_time_order, max_parts=max_parts
        )
        self._key = list(key)
        self._version = version

    @property
    def exists(self) -> bool:
        """Whether any write has been committed."""
        return self._log.exists

    def has(self, label: str) -> bool:
        """Return whether a write with this label has been committed."""
        return self._log.has(label)

    def read(self, scope: Scope | None = None) -> DataFrame:
        """Read the current rows, optionally restricted to ``scope``."""
        rows = self._log.read() if scope is None else scope(self._log.read())
        if len(self._log.folders) > 1:
            rows = latest_per_key(rows, self._key, self._version)
        return _drop_tombstones(rows)

    def upsert(self, rows: DataFrame, label: str | None = None) -> DataFrame:
        """Upsert ``rows``, which must be unique by key, and read them back from storage."""
        return self._commit(rows.withColumn(_TOMBSTONE_COLUMN, F.lit(False)), label)

    def sync(
        self, rows: DataFrame, scope: Scope, label: str | None = None
    ) -> DataFrame:
        """Upsert ``rows`` and write tombstones for all other existing rows in ``scope``.

        Returns the inserted and updated rows.
        """
        if not self.exists:
            return self.upsert(rows, label)
        row_struct = F.struct(*rows.columns)
        source_rows = rows.select(*self._key, row_struct.alias("wanted"))
        target_rows = self.read(scope).select(*self._key, row_struct.alias("stored"))
        changes = source_rows.join(target_rows, self._key, "full").filter(
            ~F.col("wanted").eqNullSafe(F.col("stored"))
        )
        columns = [
            name if name in self._key else f"wanted.{name}" for name in rows.columns
        ]
        return self._commit(
            changes.select(*columns, F.isnull("wanted").alias(_TOMBSTONE_COLUMN)), label
        )

    def _commit(self, changes: DataFrame, label: str | None) -> DataFrame:
        return _drop_tombstones(
            self._log.append(
                changes.withColumn(_PART_COLUMN, F.lit(self._log.next_number)), label
            )
        )

    def _newest_in_time_order(self, changes: DataFrame) -> DataFrame:
        """Deduplicate by key and range-partition by time. Keep tombstones, as they may delete rows in older tiers."""
        rows = latest_per_key(changes, self._key, self._version)
        time_cols = [
            name
            for name, dtype in rows.select(*self._key).dtypes
            if dtype in ("date", "timestamp")
        ]
        return rows.repartitionByRange(*time_cols, *self._key) if time_cols else rows


def _drop_tombstones(rows: DataFrame) -> DataFrame:
    return rows.filter(~F.col(_TOMBSTONE_COLUMN)).drop(_PART_COLUMN, _TOMBSTONE_COLUMN)


def publish(rows: DataFrame, path: str) -> DataFrame:
    """Replace the contents of the table at ``path`` with ``rows`` and read them back from storage."""
    return Table(rows.sparkSession, path).replace(rows)


def publish_all(output_dir: str, **tables: DataFrame) -> list[DataFrame]:
    """Publish independent tables concurrently, each to ``<output_dir>/<name>``."""
    spark = next(iter(tables.values())).sparkSession
    return run_concurrently(
        spark,
        [
            partial(publish, rows, f"{output_dir}/{name}")
            for name, rows in tables.items()
        ],
    )
