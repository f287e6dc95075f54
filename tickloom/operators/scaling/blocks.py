"""Ordered scans over series that are too long for one task.

One market may hold a third of all ticks and one account a third of all trades. Such a skewed series
is split into consecutive blocks of roughly equal size. Windows then run per block, and state from
earlier blocks (their last row, their totals) is propagated through one extra row per boundary.

Block boundaries are quantiles of the series' order columns, so even a burst within one millisecond
can be split. They affect only load balancing, not results. Their number is bounded by the task
count, by default ``spark.sql.shuffle.partitions``. Once chosen, they are embedded in the query plan
as literals, so a retried task sees the same blocks.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tickloom.functions.arrays import bisect_array
from tickloom.functions.numeric import null_to_zero
from tickloom.functions.series import Series
from tickloom.session import materialize, get_shuffle_partitions
from tickloom.sources.formats import JSON

MIN_ROWS_SETTING = "spark.tickloom.minBlockRows"
_DEFAULT_MIN_ROWS = 50_000
_BLOCKS_PER_PARTITION = 4
_SAMPLES_PER_BLOCK = 32


def get_min_block_rows(spark: SparkSession) -> int:
    """Return the row count below which splitting a series is not worth the overhead."""
    return int(spark.conf.get(MIN_ROWS_SETTING, str(_DEFAULT_MIN_ROWS)))


def assign_bounded_blocks(df: DataFrame, series: Series, max_rows: int) -> DataFrame:
    """Add a ``block`` ID that increases along each series, with at most ``max_rows`` rows per block.

    Use this for steps that load a block into memory. Unlike ``Blocks``, it needs no boundaries: rows are
    sorted, numbered within their partitions and materialized so that a retried task sees the same IDs.
    """
    sorted_df = df.orderBy(*series.keys, *series.order)
    return materialize(
        sorted_df.withColumn(
            "block", F.expr(f"monotonically_increasing_id() div {max_rows}")
        )
    )


@dataclass(frozen=True)
class Blocks:
    """Block boundaries for the long series of a table. Series that fit in one task have only block 0.

    ``cuts`` is a sorted array with the keys, order columns and ``block`` number of each row that
    ends a block. Keys and order columns together must uniquely identify a row.
    """

    series: Series
    cuts: Column | None = None
    cut_count: int = 0
    last_block: int = 0
    key_hashes: tuple[int, ...] = ()

    @classmethod
    def plan(
        cls,
        df: DataFrame,
        series: Series,
        block_size: int | None = None,
        total: int | None = None,
        tasks: int | None = None,
    ) -> "Blocks":
        """Choose boundaries about ``block_size`` rows apart; by default, a fraction of the rows per task.

        Reads only the key and order columns and shuffles only a few sampled rows per block. Pass an upper
        bound on the row count as ``total`` to skip counting ``df``; counting an unfiltered table reads no columns.
        """
        spark = df.sparkSession
        total = df.count() if total is None else total
        tasks = tasks or get_shuffle_partitions(spark)
        block_size = block_size or max(
            get_min_block_rows(spark), total // (_BLOCKS_PER_PARTITION * tasks)
        )
        if total <= block_size:
            return cls(series)

        sort_cols = [*series.keys, *series.order]
        samples_per_block = min(block_size, _SAMPLES_PER_BLOCK)
        is_sampled = (
            F.pmod(F.xxhash64(*sort_cols), F.lit(block_size)) < samples_per_block
        )
        samples = (
            df.select(*sort_cols)
            .filter(is_sampled)
            .distinct()
            .withColumn("n", series.index())
        )
        boundaries = samples.filter(
            (F.col("n") > 0) & (F.col("n") % samples_per_block == 0)
        ).select(
            *sort_cols, (F.col("n") / samples_per_block - 1).cast("int").alias("block")
        )
        boundaries_json, boundary_count, max_block, key_hashes = boundaries.agg(
            F.to_json(F.sort_array(F.collect_list(F.struct("*"))), JSON.options),
            F.count("*"),
            F.max("block"),
            F.collect_set(F.xxhash64(*series.keys)),
        ).first()
        if boundary_count == 0:
            return cls(series)
        boundaries_literal = F.from_json(
            F.lit(boundaries_json), ArrayType(boundaries.schema), JSON.options
        )
        return cls(
            series, boundaries_literal, boundary_count, max_block + 1, tuple(key_hashes)
        )

    @property
    def within(self) -> Series:
        """The series partitioned by block, for windows within a block."""
        return self.series.per("block")

    @property
    def across(self) -> Series:
        """The series ordered by block, for windows over per-block summary rows."""
        return Series(self.series.keys, ("block",))

    @property
    def is_cut(self) -> Column:
        """Whether a row's series has more than one block."""
        return F.xxhash64(*self.series.keys).isin(*self.key_hashes)

    def assign(self, df: DataFrame) -> DataFrame:
        """Add ``block``, numbered from 0 per series."""
        if self.cuts is None:
            return df.withColumn("block", F.lit(0))
        return self._locate(df).drop("passed")

    def hand_over(self, df: DataFrame, summaries: DataFrame) -> DataFrame:
        """Join each row to the previous block's summary; rows in a series' first block get nulls."""
        shifted_summaries = summaries.withColumn("block", F.col("block") + 1)
        return df.join(F.broadcast(shifted_summaries), list(self.within.keys), "left")

    def with_previous(self, df: DataFrame, *columns: str) -> DataFrame:
        """Add ``block`` and ``previous``, a struct of ``columns`` from the previous row, if any.

        The last row of each block is replicated into the next block, so this takes a single pass.
        """
        if self.cuts is None:
            return self.assign(df).withColumn(
                "previous", self.series.lag(F.struct(*columns))
            )
        block = F.col("block")
        is_block_end = self._matches(
            F.col("passed"), *self.series.keys, *self.series.order
        )
        target_blocks = F.when(is_block_end, F.array(block, block + 1)).otherwise(
            F.array(block)
        )
        return (
            self._locate(df)
            .select(*df.columns, F.posexplode(target_blocks).alias("lent", "block"))
            .withColumn("previous", self.within.lag(F.struct(*columns)))
            .filter(F.col("lent") == 0)
            .drop("lent")
        )

    def with_running_sums(
        self, df: DataFrame, exprs: Mapping[str, Column]
    ) -> DataFrame:
        """Add a running sum over the series for each named expression, treating nulls as 0."""
        sums = {name: F.sum(null_to_zero(expr)) for name, expr in exprs.items()}
        result = self.assign(df).withColumns(
            {name: total.over(self.within.so_far) for name, total in sums.items()}
        )
        if self.cuts is not None:
            cumulative_sums = [
                F.sum(name).over(self.across.so_far).alias(f"carried_{name}")
                for name in sums
            ]
            summaries = (
                self.assign(df.filter(self.is_cut))
                .groupBy(*self.within.keys)
                .agg(*[total.alias(name) for name, total in sums.items()])
                .select(*self.within.keys, *cumulative_sums)
            )
            result = self.hand_over(result, summaries)
            result = result.withColumns(
                {name: F.col(name) + null_to_zero(f"carried_{name}") for name in sums}
            )
        return result.select(*df.columns, *sums)

    def with_earlier_maximum(
        self, df: DataFrame, name: str, value: Column
    ) -> DataFrame:
        """Add column ``name`` with the maximum ``value`` over the series' preceding rows; null on the first row."""
        preceding_window = self.within.window.rowsBetween(Window.unboundedPreceding, -1)
        result = self.assign(df).withColumn(name, F.max(value).over(preceding_window))
        if self.cuts is not None:
            block_maxima = (
                self.assign(df.filter(self.is_cut))
                .groupBy(*self.within.keys)
                .agg(F.max(value).alias("carried"))
            )
            summaries = block_maxima.withColumn(
                "carried", F.max("carried").over(self.across.so_far)
            )
            result = self.hand_over(result, summaries).withColumn(
                name, F.greatest(name, "carried")
            )
        return result.select(*df.columns, name)

    def _matches(self, index: Column, *names: str) -> Column:
        return reduce(
            and_, [F.get(self.cuts[name], index) == F.col(name) for name in names]
        )

    def _locate(self, df: DataFrame) -> DataFrame:
        """Add ``passed``, the number of boundaries that sort before the row, and its ``block``."""

        def is_boundary_before_row(index: Column) -> Column:
            is_before = F.lit(False)
            for name in reversed((*self.series.keys, *self.series.order)):
                boundary = F.get(self.cuts[name], index)
                is_before = F.when(boundary == F.col(name), is_before).otherwise(
                    boundary < F.col(name)
                )
            return is_before

        insertion_index = F.when(
            self.is_cut, bisect_array(is_boundary_before_row, self.cut_count)
        )
        prev_index = F.col("passed") - 1
        block = F.when(
            self._matches(prev_index, *self.series.keys),
            F.get(self.cuts["block"], prev_index) + 1,
        )
        return df.withColumn("passed", insertion_index).withColumn(
            "block", null_to_zero(block)
        )
