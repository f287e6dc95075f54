"""Join and deduplication patterns that handle key skew."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.series import Series
from tickloom.session import get_shuffle_partitions

_HOT_KEYS_PER_PARTITION = 4


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def disable_broadcast(rows: DataFrame) -> DataFrame:
    """Prevent Spark from broadcasting either side of the next join of ``rows``.

    Spark's size estimates ignore the rows produced by an explode, so it can mistake a huge side for a small one.
    """
    return rows.hint("merge")


def lookup(
    rows: DataFrame, table: DataFrame, key: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to ``table`` so that adaptive query execution (AQE) can split skewed partitions of ``rows``.

    Spark splits a skewed partition only if both sides come directly from a shuffle and nothing
    downstream relies on the join's partitioning. That fails in the common case of a ``table`` that was
    just aggregated by the join key. Also joining on the key's hash satisfies both conditions, and
    has no effect when ``table`` is small enough for Spark to broadcast it.
    """
    key = [key] if isinstance(key, str) else list(key)
    left, right = (df.withColumn("key_hash", F.xxhash64(*key)) for df in (rows, table))
    return left.join(right, [*key, "key_hash"], how).drop("key_hash")


def semi_join(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows that have a match in ``keys_df``, using all of its columns as the join key."""
    return lookup(rows, keys_df.distinct(), keys_df.columns, "left_semi").select(
        *rows.columns
    )


def latest_per_key(rows: DataFrame, key: Sequence[str], version_col: str) -> DataFrame:
    """Return the row with the highest ``version_col`` per key. Tied rows must be exact duplicates.

    Uses an aggregate rather than a ranking window, so duplicates are combined before the shuffle.
    """
    latest_values = [
        F.max_by(name, version_col).alias(name)
        for name in rows.columns
        if name not in key
    ]
    return rows.groupBy(*key).agg(*latest_values).select(*rows.columns)


def salt_hot_keys(
    skewed_df: DataFrame, lookup_df: DataFrame, key: Sequence[str], rows_per_salt: int
) -> tuple[DataFrame, DataFrame]:
    """Salt the hot keys of ``skewed_df`` and replicate the matching ``lookup_df`` rows for every salt value.

    Both results hold the salt in a ``lane`` column, which is 0 for all other keys. Only the largest keys, a few
    per shuffle partition, are salted and broadcast; the rest are too small to cause straggler tasks.
    """
    key = list(key)
    hot_keys = F.broadcast(
        skewed_df.groupBy(*key)
        .agg(F.ceil(F.count("*") / rows_per_salt).alias("lanes"))
        .filter(F.col("lanes") > 1)
        .orderBy(F.desc("lanes"), *key)
        .limit(_HOT_KEYS_PER_PARTITION * get_shuffle_partitions(skewed_df.sparkSession))
    )
    num_salts = F.coalesce("lanes", F.lit(1))
    row_salt = F.pmod(F.xxhash64(*skewed_df.columns), num_salts).alias("lane")
    exploded_salts = F.explode(F.sequence(F.lit(0), num_salts - 1)).alias("lane")
    return (
        skewed_df.join(hot_keys, key, "left").select(*skewed_df.columns, row_salt),
        lookup_df.join(hot_keys, key, "left").select(
            *lookup_df.columns, exploded_salts
        ),
    )


def fan_out_join(
    narrow_df: DataFrame,
    wide_df: DataFrame,
    key: Sequence[str],
    how: str = "inner",
    rows_per_salt: int = 1000,
) -> DataFrame:
    """Perform a salted join in which each row of ``narrow_df`` matches a large amount of data in ``wide_df``.

    AQE detects skew from the size of a join's input, so it misses a stock that is in
    every portfolio: the rows are tiny until each is joined to the stock's history. Such keys are
    salted explicitly.
    """
    salted_df, replicated_df = salt_hot_keys(narrow_df, wide_df, key, rows_per_salt)
    return salted_df.join(disable_broadcast(replicated_df), [*key, "lane"], how).drop(
        "lane"
    )


def join_as_of(
    rows: DataFrame, bars: DataFrame, series: Series, *columns: str
) -> DataFrame:
    """Join each row to the ``columns`` of its series' latest bar at or before the row's time.

    ``rows`` must have the series' key and time columns. Only its distinct times go through the window,
    so the window size is bounded by the calendar regardless of the number of input rows.
    """
    key = [*series.keys, series.time]
    bar_values = bars.select(
        *key, F.struct(*columns).alias("bar"), F.lit(False).alias("asked")
    )
    lookup_keys = rows.select(*key).distinct().withColumn("asked", F.lit(True))
    timeline = Series(series.keys, (series.time, "asked"))
    as_of_bars = (
        union_all([bar_values, lookup_keys])
        .withColumn("bar", F.last("bar", ignorenulls=True).over(timeline.so_far))
        .filter("asked")
        .select(*key, "bar.*")
    )
    return lookup(rows, as_of_bars, key, "left")
