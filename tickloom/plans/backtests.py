"""Strategy backtesting and parameter search jobs."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.numeric import TOLERANCE
from tickloom.functions.orders import COMMISSION_RATE, STARTING_BALANCE
from tickloom.functions.series import MARKET_SERIES, STOCK_SERIES
from tickloom.functions.splits import SEED
from tickloom.functions.times import timeframe_ms
from tickloom.operators import news
from tickloom.operators.accounts.ledger import ACCOUNT_MARKET_KEYS
from tickloom.operators.backtesting import brackets, position_rules, search, sweeps
from tickloom.operators.backtesting.backtest import (
    backtest,
    balance_history,
    with_signal_array,
)
from tickloom.operators.backtesting.bounds import (
    ParameterBounds,
    search_bounds,
    search_per_market,
)
from tickloom.operators.backtesting.performance import with_strategy_curve
from tickloom.operators.backtesting.position_rules import StopTake
from tickloom.operators.backtesting.strategies import (
    BUILT_IN_STRATEGIES,
    CloseAboveAverage,
    MeanReversion,
    RsiBands,
    Strategy,
)
from tickloom.operators.backtesting.walk_forward import WalkForward
from tickloom.operators.portfolios import baskets, conditions
from tickloom.operators.prices.bars import resample_bars, with_returns
from tickloom.operators.prices.ticks import aggregate_ticks_to_bars
from tickloom.operators.scaling.joins import union_all
from tickloom.operators.scaling.tasks import partition_bounded
from tickloom.plans.inputs import InputTables
from tickloom.session import get_job_dir, materialize
from tickloom.sources.formats import CSV, JSON
from tickloom.sources.order_log import format_events
from tickloom.sources.store import Table, publish

# Default date range for crypto backtests; both bounds are inclusive.
START = datetime(2022, 1, 1)
END = datetime(2023, 1, 1)

EXAMPLE_STRATEGIES: Mapping[str, Strategy] = {
    "SMA20": CloseAboveAverage(20),
    "RSI": RsiBands(period=7, overbought=80, oversold=20),
}
SEARCH_BOUNDS = {
    "MA": ParameterBounds(
        sweeps.average_cross, {"short_window": (10, 50), "long_window": (20, 200)}
    ),
    "RSI": ParameterBounds(
        sweeps.rsi_bands,
        {"period": (7, 21), "overbought": (70, 80), "oversold": (20, 30)},
    ),
}
REVERSION_GRID = search.Grid(
    MeanReversion,
    {"lookback": (10, 20, 50), "buy_below": (95, 98), "sell_above": (102, 105)},
    tie_break=["sell_above"],
)


def strategy_backtest(
    spark: SparkSession,
    data_dir: str,
    *,
    start: datetime = START,
    end: datetime = END,
    timeframe: str | None = None,
    balance: float = STARTING_BALANCE,
    strategies: Mapping[str, Strategy] = BUILT_IN_STRATEGIES,
) -> DataFrame:
    """Backtest each strategy on every crypto market, reporting final balance, return, trades and drawdown.

    A buy signal invests all cash at the close and a sell signal closes the position, without fees. Returns one
    row per market and strategy. Signals use only bars within the date range. A ``timeframe`` such as ``4h``
    resamples the source bars to a longer interval.
    """
    bars = InputTables(spark, data_dir).market_bars(start, end, timeframe)
    return backtest(bars, MARKET_SERIES, strategies, balance).drop(
        "bar_count", "commission"
    )


def backtest_trades(
    spark: SparkSession,
    data_dir: str,
    *,
    start: datetime = START,
    end: datetime = END,
    timeframe: str | None = None,
    balance: float = STARTING_BALANCE,
    strategies: Mapping[str, Strategy] = BUILT_IN_STRATEGIES,
) -> DataFrame:
    """Return the trade log for ``strategy_backtest``, with each trade's price, units and balance.

    Shows when gains and losses occurred. Returns one row per market, strategy and trade.
    """
    bars = InputTables(spark, data_dir).market_bars(start, end, timeframe)
    signals = with_signal_array(bars, MARKET_SERIES, strategies)
    history = balance_history(signals, MARKET_SERIES, list(strategies), balance)
    return history.filter(F.col("side").isNotNull()).select(
        *MARKET_SERIES.keys,
        "strategy",
        MARKET_SERIES.time,
        "side",
        F.col("close_price").alias("price"),
        (F.col("balance") / F.col("close_price")).alias("units"),
        "balance",
    )


def custom_strategy_backtest(
    spark: SparkSession,
    data_dir: str,
    *,
    custom: Mapping[str, Strategy] = EXAMPLE_STRATEGIES,
) -> DataFrame:
    """Backtest custom strategies alongside the built-in ones, overriding any with the same name.

    Defaults to two examples: a new rule and the built-in RSI with different parameters. See
    ``operators.backtesting.strategies.Strategy`` to implement a strategy.
    """
    return strategy_backtest(
        spark, data_dir, strategies={**BUILT_IN_STRATEGIES, **custom}
    ).drop("max_drawdown")


def tick_to_backtest(
    spark: SparkSession, data_dir: str, *, timeframe: str = "1h"
) -> DataFrame:
    """Aggregate raw ticks into ``timeframe`` bars and backtest the built-in strategies in one plan.

    Supports markets without candle data. Returns one row per market and strategy, covering every
    interval with at least one tick.
    """
    ticks = InputTables(spark, data_dir).raw("ticks")
    bars = partition_bounded(
        aggregate_ticks_to_bars(ticks, timeframe_ms(timeframe)),
        ticks.count(),
        *MARKET_SERIES.keys,
    )
    return backtest(bars, MARKET_SERIES, BUILT_IN_STRATEGIES).drop("commission")


def _get_traded_markets(inputs: InputTables) -> DataFrame:
    return inputs.raw("bot_trades").select(*ACCOUNT_MARKET_KEYS).distinct()


def basket_backtest(
    spark: SparkSession, data_dir: str, *, start: datetime = START, end: datetime = END
) -> DataFrame:
    """Weight each account's markets to maximise the Sharpe ratio and sum their strategy returns.

    A basket is the set of markets an account has traded on one venue. Returns one row per basket and market.
    A basket requires more overlapping hourly observations than it has markets.
    """
    inputs = InputTables(spark, data_dir)
    return baskets.weighted_backtest(
        inputs.market_bars(start, end), _get_traded_markets(inputs)
    )


def market_condition_stress(
    spark: SparkSession,
    data_dir: str,
    *,
    start: datetime = START,
    end: datetime = END,
    runs: int = 100,
) -> DataFrame:
    """Stress test each basket's backtest under normal, bull, bear and volatile market conditions.

    Bull and bear scale every close by 1.2 and 0.8; volatile adds 2% noise to each close, redrawn for
    every run. Returns one row per basket and condition, summarising the distribution of outcomes.
    """
    inputs = InputTables(spark, data_dir)
    outcomes = conditions.condition_outcomes(
        inputs.market_bars(start, end), _get_traded_markets(inputs), runs
    )
    return conditions.summarize_conditions(outcomes, runs)


def rsi_grid_search(
    spark: SparkSession,
    data_dir: str,
    *,
    periods: Sequence[int] = search.RSI_PERIODS,
    overbought: Sequence[int] = search.OVERBOUGHT_LEVELS,
    oversold: Sequence[int] = search.OVERSOLD_LEVELS,
    start: datetime = START,
    end: datetime = END,
) -> DataFrame:
    """Grid search RSI parameters, scoring each combination by mean return across all markets.

    Returns one row per combination, with exactly one flagged ``is_best``. Markets with no trades
    contribute a return of 0.
    """
    grid = search.rsi_grid(periods, overbought, oversold)
    results = search.search_grid(
        InputTables(spark, data_dir).market_bars(start, end), grid
    )
    return results.withColumnRenamed("period", "rsi_period")


def strategy_timeframe_search(
    spark: SparkSession,
    data_dir: str,
    *,
    grid: search.Grid = REVERSION_GRID,
    timeframes: Sequence[str] = ("1h", "4h", "1d"),
    start: datetime = START,
    end: datetime = END,
) -> DataFrame:
    """Grid search a strategy's parameters on each timeframe to maximise mean return.

    Returns one row per timeframe and combination, with one per timeframe flagged ``is_best``. The strategy
    (mean reversion by default) receives prices and volume resampled to each timeframe.
    """
    bars = materialize(InputTables(spark, data_dir).market_bars(start, end))
    results = {
        timeframe: search.search_grid(
            resample_bars(bars, timeframe_ms(timeframe)), grid, TOLERANCE
        )
        for timeframe in timeframes
    }
    return union_all(
        df.select(F.lit(timeframe).alias("timeframe"), "*")
        for timeframe, df in results.items()
    )


def strategy_bounds_search(
    spark: SparkSession,
    data_dir: str,
    *,
    searches: Mapping[str, ParameterBounds] | None = None,
    candidates: int = 1000,
    seed: int = SEED,
    start: datetime = START,
    end: datetime = END,
) -> DataFrame:
    """Run a seeded random search within each strategy's parameter bounds, scoring by mean return.

    Returns one row per strategy and candidate, with one per strategy flagged ``is_best``. Defaults to the two built-in
    strategies. With 1,000 candidates, the chance of missing the top 1% of the search space is about 1 in 23,000.
    """
    searches = searches or SEARCH_BOUNDS
    columns = dict.fromkeys(
        [
            "close_price",
            *(name for bounds in searches.values() for name in bounds.columns),
        ]
    )
    bars = materialize(
        InputTables(spark, data_dir)
        .market_bars(start, end)
        .select(*MARKET_SERIES.keys, MARKET_SERIES.time, *columns)
    )
    return union_all(
        search_bounds(bars, bounds, candidates, seed).select(
            F.lit(name).alias("strategy"),
            "candidate",
            F.array(*bounds.ranges).alias("parameters"),
            *("market_count", "mean_return_pct", "trade_count", "is_best"),
        )
        for name, bounds in searches.items()
    )


def market_grid_search(
    spark: SparkSession,
    data_dir: str,
    *,
    lookbacks: Sequence[int] = (10, 20, 50, 100, 200),
    moves: Sequence[float] = (2.0, 4.0, 8.0),
    start: datetime = START,
    end: datetime = END,
) -> DataFrame:
    """Grid search the mean-reversion strategy with a separate parameter grid for each market.

    Uses the ``lookbacks`` up to a quarter of the market's bar count. ``moves`` sets the buy and sell offsets from the
    mean, in multiples of the median absolute hourly return. Returns one row per market and combination, with one
    per market flagged ``is_best``.
    """
    bars = materialize(
        InputTables(spark, data_dir)
        .market_bars(start, end)
        .select(*MARKET_SERIES.keys, MARKET_SERIES.time, "close_price")
    )
    median_abs_return = F.expr(
        "percentile_disc(0.5) WITHIN GROUP (ORDER BY abs(ret))"
    ).alias("move")
    market_stats = (
        with_returns(bars, MARKET_SERIES)
        .groupBy(*MARKET_SERIES.keys)
        .agg(F.count("*").alias("bar_count"), median_abs_return)
    )

    def build_thresholds(sign: int) -> Column:
        return F.array_distinct(
            F.array(
                *[100 + sign * 100 * multiple * F.col("move") for multiple in moves]
            )
        )

    param_grids = market_stats.select(
        *MARKET_SERIES.keys,
        F.filter(
            F.lit(list(lookbacks)), lambda lookback: 4 * lookback <= F.col("bar_count")
        ).alias("lookback"),
        build_thresholds(-1).alias("buy_below"),
        build_thresholds(1).alias("sell_above"),
    )
    return search_per_market(bars, sweeps.mean_reversion, param_grids)


def ma_window_search(
    spark: SparkSession,
    data_dir: str,
    *,
    short_bounds: tuple[int, int] = (10, 50),
    long_bounds: tuple[int, int] = (20, 200),
    start: datetime = START,
    end: datetime = END,
) -> DataFrame:
    """Search the short and long moving-average windows for the best mean return across all markets.

    An exhaustive search is too expensive, so a coarse grid is refined around its best points.
    Returns one row with the best pair and the standard pair's score as a baseline.
    """
    bars = InputTables(spark, data_dir).market_bars(start, end)
    return search.search_average_windows(bars, short_bounds, long_bounds)


def walk_forward_grid_search(
    spark: SparkSession, data_dir: str, *, train_bars: int = 252, test_bars: int = 63
) -> DataFrame:
    """Tune each market's RSI parameters on rolling training windows and evaluate them on the following bars.

    The gap between in-sample and out-of-sample returns indicates overfitting. Returns one row per market
    and fold.
    """
    bars = InputTables(spark, data_dir).market_bars()
    results = search.search_per_fold(
        bars, search.rsi_grid(), WalkForward(train_bars, test_bars)
    )
    return results.withColumnRenamed("period", "rsi_period")


def sma_commission_backtest(
    spark: SparkSession,
    data_dir: str,
    *,
    capital: float = 1_000_000.0,
    commission_rate: float = COMMISSION_RATE,
) -> DataFrame:
    """Backtest holding each stock while it closes above its 20-day SMA, net of commission.

    The strategy has high turnover, so this shows the impact of transaction costs. Returns one row per stock.
    Open positions are valued at the last close.
    """
    bars = InputTables(spark, data_dir).stock_bars()
    return backtest(
        bars, STOCK_SERIES, {"SMA20": CloseAboveAverage(20)}, capital, commission_rate
    ).select(
        "symbol",
        "trade_count",
        "commission",
        F.col("final_balance").alias("final_value"),
        (F.col("return_pct") / 100).alias("total_return"),
    )


def trailing_stop_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stock's equity curve and drawdown for a momentum strategy with a 5% trailing stop.

    The signal is long while the mean of the last ten returns is positive, and short otherwise or
    whenever the close is below the stop. Returns one row per bar.
    """
    return (
        position_rules.momentum_signals(InputTables(spark, data_dir).stock_bars())
        .transform(position_rules.with_trailing_stop)
        .withColumn("signal", F.when(F.col("stopped"), -1).otherwise(F.col("signal")))
        .transform(with_strategy_curve, STOCK_SERIES, "signal")
        .select(
            "symbol",
            "bar_date",
            "trailing_stop",
            "signal",
            "strategy_ret",
            "growth",
            "drawdown",
        )
    )


def stop_take_backtest(
    spark: SparkSession, data_dir: str, *, rule: StopTake = StopTake()
) -> DataFrame:
    """Compute return and risk for a momentum strategy with a stop-loss and a take-profit.

    By default, a position uses 10% of capital and exits at a 2% loss or a 5% gain from entry. Returns one
    row per stock with at least two strategy returns.
    """
    signals = position_rules.momentum_signals(InputTables(spark, data_dir).stock_bars())
    return position_rules.stop_take_results(
        signals.filter(F.col("momentum").isNotNull()), rule
    )


def whole_share_backtest(
    spark: SparkSession,
    data_dir: str,
    *,
    capital: float = 100_000.0,
    output_dir: str | None = None,
) -> DataFrame:
    """Backtest a momentum strategy on each stock's last year of data, trading whole shares only.

    Unlike the other backtests, this keeps the uninvested remainder in cash, as a broker would. Returns one
    row per bar. Writes ``curve`` and each stock's final ``returns``.
    """
    job_dir = get_job_dir(spark, "whole_share_backtest", output_dir)
    signals = position_rules.momentum_signals(InputTables(spark, data_dir).stock_bars())
    curve = publish(
        position_rules.whole_share_curve(signals, capital), f"{job_dir}/curve"
    )
    publish(position_rules.final_returns(curve), f"{job_dir}/returns")
    return curve


def sentiment_bracket_backtest(
    spark: SparkSession,
    data_dir: str,
    *,
    budget: float = brackets.BUDGET,
    cash_at_risk: float = brackets.CASH_AT_RISK,
    output_dir: str | None = None,
) -> DataFrame:
    """Backtest bracket orders on strong news sentiment, writing ``lots``, ``order_log`` and ``settings``.

    Each signal opens a lot that closes on its take-profit, its stop-loss or an opposite signal. Returns one
    row per lot. The order log uses the input format of ``order_log_ingest``.
    """
    strategy_name = "sentiment_brackets"
    inputs = InputTables(spark, data_dir)
    job_dir = get_job_dir(spark, "sentiment_bracket_backtest", output_dir)
    headlines = news.scored_headlines(inputs.raw("news_articles"))
    signals = news.with_headline_sentiment(inputs.stock_bars(), headlines)
    lots = publish(
        brackets.bracket_lots(signals, budget, cash_at_risk), f"{job_dir}/lots"
    )
    events = brackets.order_events(lots).sortWithinPartitions(
        "symbol", "event_date", "entry_date", "step"
    )
    Table(spark, f"{job_dir}/order_log", CSV).replace(
        format_events(events, strategy_name)
    )
    settings = lots.agg(
        F.lit(strategy_name).alias("name"),
        F.lit(budget).alias("budget"),
        F.lit(cash_at_risk).alias("cash_at_risk"),
        F.min("entry_date").alias("first_entry"),
        F.max("entry_date").alias("last_entry"),
    )
    Table(spark, f"{job_dir}/settings", JSON).replace(settings)
    return lots
