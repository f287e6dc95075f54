"""Tests for the side outputs that jobs persist and for the idempotency of reruns."""

import json
from dataclasses import dataclass
from datetime import datetime
from itertools import groupby
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_rows_equal, close, to_tuples
from tests.jobs import of
from tests.plain import markets as plain_markets
from tests.plain.data import closes, last, mean
from tickloom.functions.numeric import to_signal
from tickloom.operators.backtesting.search import Grid
from tickloom.operators.backtesting.strategies import PythonRule, SeriesRule, Strategy
from tickloom.plans import backtests, ingest, markets
from tickloom.sources.store import Table


def test_backfill_resumes_after_last_saved_bar_per_market(spark, tables, tmp_path):
    ingest.candle_history_backfill(
        spark, tables.folder, end=datetime(2022, 12, 29), output_dir=str(tmp_path)
    )
    resumed_df = ingest.candle_history_backfill(
        spark, tables.folder, output_dir=str(tmp_path)
    )
    assert_rows_equal(
        resumed_df.toArrow(), plain_markets.candle_history_backfill(tables)
    )
    assert (
        next(tmp_path.glob("history/*/*.csv"))
        .read_text()
        .startswith("venue,symbol,bar_time,open_price")
    )


class Breakout(Strategy):
    def signal(self, series):
        price = F.col("close_price")
        window = series.last(24)
        return to_signal(
            up=price >= F.max(price).over(window),
            down=price <= F.min(price).over(window),
        )


@pytest.mark.parametrize("form", ["expression", "per bar", "per series"])
def test_backtest_supports_expression_and_python_strategies(spark, tables, form):
    def breakout(prices):
        *_, price = prices
        return 1 if price >= max(prices) else -int(price <= min(prices))

    strategy = {
        "expression": Breakout(),
        "per bar": PythonRule(breakout, lookback=24),
        "per series": SeriesRule(
            lambda bars: bars.close_price.rolling(24, min_periods=1).apply(breakout)
        ),
    }[form]
    results = backtests.strategy_backtest(
        spark, tables.folder, strategies={"breakout": strategy}
    ).toArrow()
    expected = []
    for market, bars in plain_markets.get_retained_bars(tables).items():
        signals = [breakout(last(closes(bars), i, 24)) for i in range(len(bars))]
        expected.append(
            (*market, "breakout", *plain_markets.trade(closes(bars), signals))
        )
    assert_rows_equal(results, expected)


@dataclass
class HighVolumeStrategy(Strategy):
    volume: float

    def signal(self, series):
        return to_signal(
            up=F.col("volume") > self.volume,
            down=F.col("high_price") > 1.03 * F.col("open_price"),
        )


def test_timeframe_search_runs_custom_strategy_on_resampled_ohlcv_bars(spark, tables):
    def compute_return_pct(bars, volume_threshold):
        periods = [
            list(period)
            for _, period in groupby(bars, lambda bar: bar.open_ms // 10_800_000)
        ]
        is_high_volume = [
            sum(bar.volume for bar in period) > volume_threshold for period in periods
        ]
        is_price_spike = [
            max(bar.high_price for bar in period) > 1.03 * period[0].open_price
            for period in periods
        ]
        signals = [
            1 if up else -down for up, down in zip(is_high_volume, is_price_spike)
        ]
        return plain_markets.trade(
            [period[-1].close_price for period in periods], signals
        )[1]

    grid = Grid(HighVolumeStrategy, {"volume": [900.05, 1800.05]})
    market_bars = plain_markets.get_retained_bars(tables).values()
    results = backtests.strategy_timeframe_search(
        spark, tables.folder, grid=grid, timeframes=["3h"]
    ).collect()
    expected = {
        volume: mean([compute_return_pct(bars, volume) for bars in market_bars])
        for volume in grid.values["volume"]
    }
    assert {row.volume: row.mean_return_pct for row in results} == pytest.approx(
        expected
    )
