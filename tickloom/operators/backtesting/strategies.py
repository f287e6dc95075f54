"""Rule-based strategies that map a market's bar history to a signal of 1 (buy), -1 (sell) or 0."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.numeric import (
    above,
    to_flag,
    long_or_short,
    null_to_zero,
    to_signal,
)
from tickloom.functions.series import MARKET_SERIES, Series
from tickloom.operators.prices.indicators import simple_rsi
from tickloom.operators.scaling.tasks import scan_series


class Strategy(ABC):
    """Base class for trading rules. Expects bars produced by ``bars.with_returns``."""

    def measures(self, series: Series) -> dict[str, Column]:
        """Return the signal's indicator columns by name. Names shared across strategies are computed once."""
        return {}

    def prepare(self, bars: DataFrame, series: Series) -> DataFrame:
        """Add any signal inputs that cannot be computed with a column expression."""
        return bars

    @abstractmethod
    def signal(self, series: Series) -> Column:
        """Return the signal for each bar, using only the current and earlier bars."""


@dataclass(frozen=True)
class AverageCross(Strategy):
    """Buy when the short moving average of the close crosses above the long one, sell when it crosses back."""

    short_window: int = 20
    long_window: int = 50

    def measures(self, series: Series) -> dict[str, Column]:
        bar_count = F.col("bar_no") + 1
        return {
            f"mean_{n}": F.sum("close_price").over(series.last(n))
            / F.least(bar_count, F.lit(n))
            for n in (self.short_window, self.long_window)
        }

    def short_leads(self, from_bar: int) -> Column:
        """Return whether the short average is above the long one; always false before ``from_bar``."""
        short_above_long = above(
            f"mean_{self.short_window}", f"mean_{self.long_window}"
        )
        return (F.col("bar_no") >= from_bar) & short_above_long

    def signal(self, series: Series) -> Column:
        state = to_flag(self.short_leads(self.short_window))
        return null_to_zero(
            F.when(F.col("bar_no") >= self.long_window - 1, state - series.lag(state))
        )


class AverageTrend(AverageCross):
    """Signal 1 when the long window is full and the short average is above the long one, otherwise -1."""

    def signal(self, series: Series) -> Column:
        return long_or_short(self.short_leads(self.long_window - 1))


@dataclass(frozen=True)
class RsiBands(Strategy):
    """Buy while the relative strength index is oversold, sell while it is overbought."""

    period: int = 14
    overbought: float = 70
    oversold: float = 30

    def measures(self, series: Series) -> dict[str, Column]:
        return {f"rsi_{self.period}": simple_rsi(series, self.period)}

    def signal(self, series: Series) -> Column:
        rsi = F.col(f"rsi_{self.period}")
        return -to_signal(above(rsi, self.overbought), above(self.oversold, rsi))


@dataclass(frozen=True)
class CloseAboveAverage(Strategy):
    """Buy while the close is above the mean of the last ``length`` closes, sell while below."""

    length: int = 20

    def measures(self, series: Series) -> dict[str, Column]:
        return {f"sma_{self.length}": series.mean("close_price", self.length)}

    def signal(self, series: Series) -> Column:
        average = F.col(f"sma_{self.length}")
        return to_signal(above("close_price", average), above(average, "close_price"))


@dataclass(frozen=True)
class MeanReversion(Strategy):
    """Buy while the close is below ``buy_below`` percent of its moving average, sell above ``sell_above``."""

    lookback: int = 20
    buy_below: float = 95
    sell_above: float = 105

    def measures(self, series: Series) -> dict[str, Column]:
        return {f"sma_{self.lookback}": series.mean("close_price", self.lookback)}

    def signal(self, series: Series) -> Column:
        pct_of_average = 100 * F.col("close_price") / F.col(f"sma_{self.lookback}")
        return to_signal(
            above(self.buy_below, pct_of_average),
            above(pct_of_average, self.sell_above),
        )


@dataclass(frozen=True)
class PythonRule(Strategy):
    """A rule written in plain Python, called on every bar with the last ``lookback`` closes.

    By far the slowest option, but safe from look-ahead bias. ``SeriesRule`` needs only one call per series.
    """

    rule: Callable[[pd.Series], int]
    lookback: int

    def signal(self, series: Series) -> Column:
        rule = self.rule

        @F.pandas_udf("int")
        def apply_rule(closes: pd.Series) -> int:
            return rule(closes)

        return apply_rule("close_price").over(series.last(self.lookback))


@dataclass(frozen=True)
class SeriesRule(Strategy):
    """A rule written with pandas, called once per series with its bars in time order.

    The rule returns one signal per bar and is responsible for avoiding look-ahead bias.
    """

    rule: Callable[[pd.DataFrame], Sequence[int]]

    def prepare(self, bars: DataFrame, series: Series) -> DataFrame:
        rule, name = self.rule, f"rule_{id(self.rule)}"
        return scan_series(
            bars.drop(name),
            series,
            lambda rows: {name: rule(rows.to_pandas())},
            f"{name} int",
        )

    def signal(self, series: Series) -> Column:
        return F.col(f"rule_{id(self.rule)}")


BUILT_IN_STRATEGIES: Mapping[str, Strategy] = {"MA": AverageCross(), "RSI": RsiBands()}


def with_measures(bars: DataFrame, series: Series, *strategies: Strategy) -> DataFrame:
    """Add the indicator columns of all strategies, deduplicated by name."""
    for strategy in strategies:
        bars = strategy.prepare(bars, series)
    return bars.withColumns(
        {k: v for s in strategies for k, v in s.measures(series).items()}
    )


def with_rule_signals(bars: DataFrame, series: Series = MARKET_SERIES) -> DataFrame:
    """Add ``ma_signal``, ``trend_signal``, ``rsi`` and ``rsi_signal`` using default parameters."""
    cross = AverageCross()
    trend = AverageTrend()
    bands = RsiBands()
    return with_measures(bars, series, cross, trend, bands).select(
        *bars.columns,
        cross.signal(series).alias("ma_signal"),
        trend.signal(series).alias("trend_signal"),
        F.col(f"rsi_{bands.period}").alias("rsi"),
        bands.signal(series).alias("rsi_signal"),
    )


def with_adaptive_signal(
    signals: DataFrame,
    series: Series = MARKET_SERIES,
    lookback: int = 30,
    margin: float = 1e-12,
) -> DataFrame:
    """Add each strategy's rolling score, the ``chosen`` strategy and its signal as ``adaptive_signal``.

    A score is the mean of signal times return. RSI is chosen only if it beats MA by more than ``margin``.
    """
    strategy_returns = signals.withColumns(
        {
            f"{name}_score": F.col(f"{name}_signal") * F.col("ret")
            for name in ("ma", "rsi")
        }
    )
    scored = strategy_returns.withColumns(
        {name: series.mean(name, lookback) for name in ("ma_score", "rsi_score")}
    )
    use_rsi = F.col("rsi_score") - F.col("ma_score") > margin
    return scored.withColumns(
        {
            "chosen": F.when(use_rsi, "RSI").otherwise("MA"),
            "adaptive_signal": F.when(use_rsi, F.col("rsi_signal")).otherwise(
                F.col("ma_signal")
            ),
        }
    )
