"""Build clean series from raw bars: validation, deduplication and returns."""

import math
from datetime import datetime
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.arrays import bisect_array
from tickloom.functions.numeric import null_to_false, is_positive, relative_change
from tickloom.functions.series import MARKET_SERIES, STOCK_SERIES, Series
from tickloom.functions.text import base_asset
from tickloom.functions.times import timestamp_literal, period_start
from tickloom.operators.scaling.joins import latest_per_key

PRICE_COLUMNS = ("open_price", "high_price", "low_price", "close_price")
RECENT_BARS = 100


def _validation_checks() -> dict[str, Column]:
    volume = F.col("volume")
    checks = {f"bad_{name}": is_positive(name) for name in PRICE_COLUMNS}
    return {**checks, "bad_volume": (volume >= 0) & (volume < math.inf)}


def is_valid_bar() -> Column:
    """Return true if a raw row passes all validation checks, otherwise null or false."""
    return reduce(and_, _validation_checks().values())


def get_invalid_rows(raw: DataFrame) -> DataFrame:
    """Return the rows that fail validation, with the first failed check as ``reason``."""
    reason = F.coalesce(
        *[
            F.when(~null_to_false(check), name)
            for name, check in _validation_checks().items()
        ]
    )
    return raw.withColumn("reason", reason).filter(F.col("reason").isNotNull())


def _get_valid_rows(raw: DataFrame, series: Series) -> DataFrame:
    return raw.filter(is_valid_bar()).select(
        *series.keys, series.time, "row_id", *PRICE_COLUMNS, "volume"
    )


def _clean(raw: DataFrame, series: Series) -> DataFrame:
    return latest_per_key(
        _get_valid_rows(raw, series), [*series.keys, series.time], "row_id"
    )


def clean_stock_bars(raw: DataFrame) -> DataFrame:
    """Deduplicate bars by symbol and date, keeping the most recently ingested valid row."""
    return _clean(raw, STOCK_SERIES)


def last_stock_closes(raw: DataFrame) -> DataFrame:
    """Return the date and close of each stock's latest valid bar, without shuffling earlier bars."""
    latest_bar = F.max(F.struct("bar_date", "row_id", "close_price")).alias("last")
    return (
        _get_valid_rows(raw, STOCK_SERIES)
        .groupBy("symbol")
        .agg(latest_bar)
        .select("symbol", "last.*")
    )


def clean_candles(
    raw: DataFrame, start: datetime | None = None, end: datetime | None = None
) -> DataFrame:
    """Return the latest valid row per market and hour, from ``start`` to ``end`` inclusive."""
    if start is not None:
        raw = raw.filter(F.col("open_ms") >= F.unix_millis(timestamp_literal(start)))
    if end is not None:
        raw = raw.filter(F.col("open_ms") <= F.unix_millis(timestamp_literal(end)))
    return _clean(
        raw.withColumn("bar_time", F.timestamp_millis("open_ms")), MARKET_SERIES
    )


def resample_bars(
    bars: DataFrame,
    period_ms: int,
    open_by: str = "bar_time",
    close_by: str = "bar_time",
) -> DataFrame:
    """Resample to one bar per market and period, with periods aligned to UTC midnight.

    The open comes from the bar with the lowest ``open_by`` and the close from the bar with the
    highest ``close_by``.
    """
    return combine_bars(
        bars, period_start(F.unix_millis("bar_time"), period_ms), open_by, close_by
    )


def combine_bars(
    bars: DataFrame, start: Column, open_by: str, close_by: str
) -> DataFrame:
    """Aggregate bars as in ``resample_bars``, using ``start`` as the start of each bar's period."""
    return (
        bars.groupBy(*MARKET_SERIES.keys, start.alias("start"))
        .agg(
            F.min_by("open_price", open_by).alias("open_price"),
            F.max("high_price").alias("high_price"),
            F.min("low_price").alias("low_price"),
            F.max_by("close_price", close_by).alias("close_price"),
            *[
                F.sum(name).alias(name)
                for name in ("volume", "tick_count")
                if name in bars.columns
            ],
        )
        .withColumnRenamed("start", "bar_time")
    )


def with_returns(bars: DataFrame, series: Series) -> DataFrame:
    """Add the columns that indicators require: zero-based ``bar_no``, ``previous_close`` and ``ret``."""
    return bars.withColumns(
        {"bar_no": series.index(), "previous_close": series.lag("close_price")}
    ).withColumn("ret", relative_change("close_price", "previous_close"))


def last_n_bars(bars: DataFrame, series: Series, count: int) -> DataFrame:
    """Return the last ``count`` bars of each series, with ``age`` 0 for the latest."""
    ranked = bars.withColumn("age", series.age()).filter(F.col("age") <= count)
    return ranked.withColumn("age", F.col("age") - 1)


def last_bars(bars: DataFrame, series: Series) -> DataFrame:
    """Return the latest row of each series."""
    return latest_per_key(bars, series.keys, series.time)


def pack_series(bars: DataFrame, series: Series, *columns: str) -> DataFrame:
    """Collect each series into one row, with ``times`` and each of ``columns`` as time-ordered arrays.

    Shuffling a history as arrays is much cheaper than shuffling rows that each repeat the key.
    """
    history = F.sort_array(F.collect_list(F.struct(series.time, *columns))).alias(
        "history"
    )
    return (
        bars.groupBy(*series.keys)
        .agg(history)
        .select(
            *series.keys,
            F.col(f"history.{series.time}").alias("times"),
            *[f"history.{name}" for name in columns],
        )
    )


def trim(
    packed: DataFrame, start_column: str, end_column: str, *columns: str
) -> DataFrame:
    """Slice packed ``times`` and ``columns`` to the range ``start_column`` to ``end_column`` inclusive.

    Adds ``skipped``, the number of leading elements removed.
    """
    start_index = bisect_array(
        lambda index: F.get("times", index) < F.col(start_column)
    )
    end_index = bisect_array(lambda index: F.get("times", index) <= F.col(end_column))
    return (
        packed.withColumn("skipped", start_index)
        .withColumn("kept", F.greatest(end_index - F.col("skipped"), F.lit(0)))
        .withColumns(
            {
                name: F.slice(name, F.col("skipped") + 1, "kept")
                for name in ("times", *columns)
            }
        )
        .drop("kept")
    )


def market_status(bars: DataFrame, last_prices: DataFrame, lookback: int) -> DataFrame:
    """Return each market's last ``lookback`` closes and last traded price; either may be missing."""
    recent = pack_series(
        last_n_bars(bars, MARKET_SERIES, lookback), MARKET_SERIES, "close_price"
    )
    return recent.join(last_prices, list(MARKET_SERIES.keys), "full").select(
        *MARKET_SERIES.keys,
        base_asset("symbol").alias("base_asset"),
        F.coalesce("close_price", F.array()).alias("price_history"),
        F.element_at("times", -1).alias("last_bar_time"),
        F.element_at("close_price", -1).alias("last_close"),
        "last_price",
    )
