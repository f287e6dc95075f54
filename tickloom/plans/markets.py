"""Crypto market analytics jobs: status, signals and tick statistics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.series import MARKET_SERIES
from tickloom.operators.accounts.guards import volatility_alerts
from tickloom.operators.backtesting.strategies import (
    with_adaptive_signal,
    with_rule_signals,
)
from tickloom.operators.prices import ticks
from tickloom.operators.prices.bars import market_status
from tickloom.plans.inputs import InputTables


def market_status_snapshot(
    spark: SparkSession, data_dir: str, *, history: int = 24
) -> DataFrame:
    """Return each market's last traded price and recent closing prices for a status page.

    One row per market with a bar or a tick. The price comes from ticks and the history from bars, so
    either may be missing.
    """
    inputs = InputTables(spark, data_dir)
    return market_status(
        inputs.market_bars(), ticks.last_prices(inputs.raw("ticks")), history
    )


def strategy_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute moving-average crossover, trend and RSI signals for every hourly bar.

    The crossover signal fires once when the 20-bar average crosses the 50-bar average, and the trend
    signal indicates which is higher. The 14-bar RSI signals a buy below 30 and a sell above 70.
    """
    signals = with_rule_signals(InputTables(spark, data_dir).market_returns())
    return signals.select(
        *MARKET_SERIES.keys,
        MARKET_SERIES.time,
        "ma_signal",
        "trend_signal",
        "rsi",
        "rsi_signal"
    )


def adaptive_strategy_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each bar's signal from the best-performing strategy over the trailing 30 bars.

    Trend following and mean reversion suit different markets, so the bot switches between them. One row
    per bar, with both scores and the selected strategy.
    """
    signals = with_adaptive_signal(
        with_rule_signals(InputTables(spark, data_dir).market_returns())
    )
    signal_col = F.col("adaptive_signal").alias("signal")
    return signals.select(
        *MARKET_SERIES.keys,
        MARKET_SERIES.time,
        "ma_score",
        "rsi_score",
        "chosen",
        signal_col
    )


def volatility_alert_history(
    spark: SparkSession, data_dir: str, *, limit: float = 0.05
) -> DataFrame:
    """Return historical bars where the price range or standard deviation of returns exceeded ``limit``.

    Batch equivalent of ``stream_volatility_alerts``, for checking how often a threshold would trigger.
    """
    return volatility_alerts(InputTables(spark, data_dir).market_bars(), limit)


def tick_macd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exponential moving averages and the MACD histogram at every tick.

    The averages cover a market's full history without resetting. A market with too many ticks for
    one task is processed in blocks, with the same result.
    """
    return ticks.compute_tick_macd(InputTables(spark, data_dir).raw("ticks"))


def tick_var_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each market's value at risk and expected shortfall from tick-to-tick returns.

    An exact percentile would collect a market's returns in one task, so the threshold comes from a
    quantile sketch. The count and mean of the returns at or below that threshold are exact.
    """
    return ticks.compute_tick_tail_risk(InputTables(spark, data_dir).raw("ticks"))
