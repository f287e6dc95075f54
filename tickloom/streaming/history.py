"""History tables for incremental recomputation after late or corrected rows.

Rows are accepted however late they arrive, so there is no watermark. Instead, each batch finds its
earliest change in every series and reads back only the rows from there on, plus the required lookback.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.numeric import null_to_zero
from tickloom.functions.series import STOCK_SERIES, Series
from tickloom.operators.accounts.bot_trades import (
    LINK,
    TRADE_SERIES,
    latest_trades,
    with_profit,
)
from tickloom.operators.prices.bars import clean_stock_bars, with_returns
from tickloom.operators.prices.indicators import RUNNING_TOTAL_COLUMNS, WARM_UP_BARS
from tickloom.operators.prices.regimes import DAILY_INDICATORS, all_indicators
from tickloom.operators.scaling.joins import lookup, union_all
from tickloom.session import run_concurrently, materialize
from tickloom.sources.store import KeyedTable, Scope, scope_to_keys, scope_since


def get_start_times(df: DataFrame, series: Series) -> DataFrame:
    """Return the earliest time of each series in ``df``."""
    return df.groupBy(*series.keys).agg(F.min(series.time).alias(series.time))


@dataclass(frozen=True)
class Revision:
    """The range affected by a batch: ``scope`` covers each series from its first changed bar onward.

    ``bars`` holds those bars and their lookback rows, with the time of the first change as ``changed_from``.
    """

    bars: DataFrame
    scope: Scope


class BarHistory:
    """All bars received so far, for results that depend on the last ``lookback`` bars.

    Series can have gaps, so a bar count cannot be derived from a timestamp. Each series therefore keeps a
    sparse index, ``marks``: the times of its first bar and of every ``lookback``-th bar after it. Bars are
    never deleted, so index entries stay at least that many bars apart.
    """

    def __init__(self, spark: SparkSession, folder: str, series: Series, lookback: int):
        self.bars = KeyedTable(
            spark, f"{folder}/bars", [*series.keys, series.time], "row_id"
        )
        self._marks = KeyedTable(spark, f"{folder}/bar_marks", series.keys)
        self._series = series
        self._lookback = lookback

    def merge[T](
        self, bars: DataFrame, label: str, recompute: Callable[[Revision], T]
    ) -> T:
        """Upsert cleaned ``bars`` under ``label`` and call ``recompute`` on the affected range."""
        series = self._series
        keys = list(self._series.keys)
        time = F.col(self._series.time)
        stored = self.bars.upsert(bars, label)
        changes = get_start_times(stored, series).withColumn("changed_from", time)
        if self._marks.exists:
            prior_marks = F.filter("marks", lambda mark: mark <= time)
            start = F.coalesce(
                F.try_element_at(prior_marks, F.lit(-2)),
                F.least(F.get("marks", 0), time),
            )
            read_plan = materialize(
                changes.join(self._marks.read(), keys, "left").withColumn(
                    series.time, start
                )
            )
            stored = materialize(
                self.bars.read(scope_since(read_plan.select(*keys, time), series.time))
            )
        else:
            read_plan = changes.withColumn("marks", F.array(time))

        start_times = read_plan.select(*keys, "changed_from")
        scope = scope_since(
            start_times.withColumnRenamed("changed_from", series.time), series.time
        )
        revision = Revision(stored.join(start_times, keys), scope)
        tasks = [
            lambda: recompute(revision),
            lambda: self._renew_marks(read_plan, stored, label),
        ]
        return run_concurrently(bars.sparkSession, tasks)[0]

    def _renew_marks(self, read_plan: DataFrame, bars: DataFrame, label: str) -> None:
        keys = list(self._series.keys)
        time = F.col(self._series.time)
        new_marks = (
            bars.withColumn("index", self._series.index())
            .filter(F.col("index") % self._lookback == 0)
            .groupBy(*keys)
            .agg(F.sort_array(F.collect_list(time)).alias("renewed"))
        )
        marks = F.concat(
            F.coalesce(F.filter("marks", lambda mark: mark < time), F.array()),
            "renewed",
        )
        self._marks.upsert(
            read_plan.join(new_marks, keys).select(*keys, marks.alias("marks")), label
        )

    def has(self, label: str) -> bool:
        """Return whether the batch with this label has been stored and indexed."""
        return self._marks.has(label)


class IndicatorHistory:
    """Stock bars and their indicators, updated incrementally from each stock's last unchanged bar."""

    def __init__(self, spark: SparkSession, folder: str):
        # With this lookback, a stock is either past its warm-up or recomputed from its first bar.
        self._history = BarHistory(spark, folder, STOCK_SERIES, WARM_UP_BARS + 1)
        self.indicators = KeyedTable(
            spark, f"{folder}/indicators", ["symbol", "bar_date"]
        )

    def has(self, label: str) -> bool:
        """Return whether the batch with this label has been fully applied."""
        return self._history.has(label) and self.indicators.has(label)

    def merge(self, raw_bars: DataFrame, label: str) -> DataFrame:
        """Merge a batch of raw stock bars and return the upserted indicator rows."""

        def upsert_indicators(revision: Revision) -> DataFrame:
            return self.indicators.upsert(self._continue(revision.bars), label)

        return self._history.merge(clean_stock_bars(raw_bars), label, upsert_indicators)

    def _continue(self, bars: DataFrame) -> DataFrame:
        is_unchanged = F.col("bar_date") < F.col("changed_from")
        df = with_returns(bars, STOCK_SERIES)
        if self.indicators.exists:
            last_unchanged = (
                bars.filter(is_unchanged)
                .groupBy("symbol")
                .agg(F.max("bar_date").alias("bar_date"))
            )
            states = (
                self.indicators.read(
                    scope_to_keys(materialize(last_unchanged), "bar_date")
                )
                .filter(F.col("bar_no") >= WARM_UP_BARS)
                .select(
                    "symbol",
                    F.struct("bar_no", *RUNNING_TOTAL_COLUMNS).alias("resumed"),
                )
            )
            bar_offset = (
                F.col("resumed.bar_no")
                + 1
                - F.count_if(is_unchanged).over(STOCK_SERIES.whole)
            )
            df = df.join(states, "symbol", "left")
            df = df.withColumn(
                "bar_no", (F.col("bar_no") + null_to_zero(bar_offset)).cast("int")
            )
        columns = dict.fromkeys(
            ("symbol", "bar_date", "bar_no", *DAILY_INDICATORS, *RUNNING_TOTAL_COLUMNS)
        )
        return all_indicators(df).filter(~is_unchanged).select(*columns)


class PriceHistory:
    """Closing prices, stored as one array per stock and year. A batch rewrites only the affected years."""

    def __init__(self, spark: SparkSession, folder: str):
        self._years = KeyedTable(spark, f"{folder}/closes", ["symbol", "year"])

    def merge(self, raw_bars: DataFrame, label: str) -> DataFrame:
        """Merge a batch of raw stock bars and return the upserted yearly rows."""
        bar = F.struct("bar_date", "row_id", "close_price", "volume")
        by_year = clean_stock_bars(raw_bars).groupBy(
            "symbol", F.trunc("bar_date", "year").alias("year")
        )
        years = by_year.agg(F.sort_array(F.collect_list(bar)).alias("bars"))
        if self._years.exists:
            stored = self._years.read(
                scope_to_keys(years.select("symbol", "year"), "year")
            ).withColumnRenamed("bars", "old")
            merged = F.sort_array(F.concat("bars", F.coalesce("old", F.array())))
            years = years.join(stored, ["symbol", "year"], "left").select(
                "symbol", "year", merged.alias("bars")
            )
        deduplicated = F.filter(
            "bars", lambda x, i: ~x.bar_date.eqNullSafe(F.get("bars", i + 1).bar_date)
        )
        return self._years.upsert(
            years.withColumns({"bars": deduplicated, "last": F.element_at("bars", -1)}),
            label,
        )

    def read(self, scope: Scope) -> DataFrame:
        """Return the ``times`` and ``close_price`` arrays for each stock."""
        bars = F.flatten(F.sort_array(F.collect_list("bars"))).alias("bars")
        stocks = self._years.read(scope).groupBy("symbol").agg(bars)
        return stocks.select(
            "symbol", F.col("bars.bar_date").alias("times"), "bars.close_price"
        )

    def last_closes(self, scope: Scope) -> DataFrame:
        """Return ``last_close`` and ``last_volume`` for each stock without reading the yearly arrays."""
        stocks = (
            self._years.read(scope).groupBy("symbol").agg(F.max("last").alias("last"))
        )
        return stocks.selectExpr(
            "symbol",
            "last.close_price AS last_close",
            "double(last.volume) AS last_volume",
        )


class TradeHistory:
    """All bot trades so far, each with its predecessor in the same account and market.

    A late trade's predecessor is read from the next stored trade, or from ``latest`` if there is
    none, so trades older than a batch's earliest trade are never reread.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.trades = KeyedTable(
            spark, f"{folder}/trades", [*TRADE_SERIES.keys, *TRADE_SERIES.order]
        )
        self.latest = KeyedTable(spark, f"{folder}/latest_trades", TRADE_SERIES.keys)

    def merge(self, trades: DataFrame, label: str) -> DataFrame:
        """Upsert valid ``trades`` and return them and all later trades in their series, with profits."""
        base_columns = [*TRADE_SERIES.keys, *LINK, "position_size"]
        df = trades.select(*base_columns)
        if self.latest.exists:
            start_times = get_start_times(trades, TRADE_SERIES)
            later_trades = self.trades.read(scope_since(start_times, TRADE_SERIES.time))
            predecessors = (
                union_all(
                    [
                        later_trades.select(*TRADE_SERIES.keys, "previous.*"),
                        self.latest.read(),
                    ]
                )
                .transform(
                    lookup,
                    start_times.withColumnRenamed(TRADE_SERIES.time, "start"),
                    TRADE_SERIES.keys,
                )
                .filter(F.col(TRADE_SERIES.time) < F.col("start"))
            )
            df = union_all([df, later_trades, predecessors]).select(*base_columns)
        trades_with_profit = with_profit(materialize(df.distinct()))
        stored = self.trades.upsert(
            trades_with_profit.filter(F.col("position_size").isNotNull()), label
        )
        self.latest.upsert(latest_trades(stored), label)
        return stored
