"""Profit, win rate, losses and holdings computed from the trades recorded by live bots."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.numeric import (
    finite_or_null,
    null_to_false,
    is_positive,
    logistic,
    null_to_zero,
)
from tickloom.functions.orders import SIDES, STARTING_BALANCE, lookup_by_side
from tickloom.functions.series import MARKET_SERIES, Series
from tickloom.functions.times import explode_range, utc_day, utc_hour
from tickloom.operators.accounts.ledger import ACCOUNT_MARKET_KEYS
from tickloom.operators.scaling.blocks import Blocks
from tickloom.operators.scaling.joins import lookup

TRADE_SERIES = Series(ACCOUNT_MARKET_KEYS, ("traded_at", "trade_id"))
# Columns needed from the previous trade.
LINK = (*TRADE_SERIES.order, "side", "price")
DAILY_LOSS_LIMIT = 0.05 * STARTING_BALANCE

# Initial weight of each model in the live bot's blended signal.
MODEL_WEIGHTS = {"ensemble": 0.3, "sequence": 0.2, "agent": 0.2, "adaptive": 0.3}


def filter_valid_trades(raw_trades: DataFrame) -> DataFrame:
    """Keep buy and sell trades with a finite, positive price and size."""
    return raw_trades.filter(
        F.col("side").isin(*SIDES) & is_positive("price") & is_positive("position_size")
    )


def _signed_size() -> Column:
    return lookup_by_side({"buy": 1.0, "sell": -1.0}) * F.col("position_size")


def with_profit(trades: DataFrame) -> DataFrame:
    """Add the ``previous`` trade per account and market, and the ``profit`` on it if the sides differ."""
    lagged = Blocks.plan(trades, TRADE_SERIES).with_previous(trades, *LINK)
    pnl = (F.col("previous.price") - F.col("price")) * _signed_size()
    profit = F.when(F.col("previous.side") != F.col("side"), pnl).otherwise(0.0)
    return lagged.drop("block").withColumn("profit", profit)


def running_profit(trades: DataFrame) -> DataFrame:
    """Return each trade with its ``profit`` and the account's cumulative ``total_profit`` across markets."""
    account_series = Series(("account_id",), TRADE_SERIES.order)
    profits = with_profit(trades).select(
        "trade_id", *ACCOUNT_MARKET_KEYS, "traded_at", "side", "price", "profit"
    )
    return Blocks.plan(trades, account_series).with_running_sums(
        profits, {"total_profit": F.col("profit")}
    )


def latest_trades(trades: DataFrame) -> DataFrame:
    """Return the latest trade per account and market."""
    latest = F.max(F.struct(*LINK)).alias("last")
    return (
        trades.groupBy(*ACCOUNT_MARKET_KEYS)
        .agg(latest)
        .select(*ACCOUNT_MARKET_KEYS, "last.*")
    )


def _performance_aggregates() -> list[Column]:
    return [
        F.count("profit").alias("trade_count"),
        null_to_zero(F.sum("profit")).alias("total_profit"),
        F.count_if(F.col("profit") > 0).alias("wins"),
    ]


def _win_rate() -> Column:
    return null_to_zero(F.try_divide("wins", "trade_count")).alias("win_rate")


def account_performance(profits: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return trade count, profit and win rate per account, with zeros for ``accounts`` without trades."""
    combined = profits.select("account_id", "profit").unionByName(
        accounts, allowMissingColumns=True
    )
    totals = combined.groupBy("account_id").agg(*_performance_aggregates())
    return totals.select("account_id", "trade_count", "total_profit", _win_rate())


def _running_performance(
    profits: DataFrame,
    period: Column,
    period_name: str,
    opening: DataFrame | None = None,
) -> DataFrame:
    running_window = Series(("account_id",), (period_name,)).so_far
    period_totals = profits.groupBy("account_id", period.alias(period_name)).agg(
        *_performance_aggregates()
    )
    if opening is not None:
        period_totals = period_totals.unionByName(
            opening.select(*period_totals.columns)
        )
    running_totals = {
        column: F.sum(column).over(running_window)
        for column in period_totals.columns[2:]
    }
    return period_totals.withColumns(running_totals).select("*", _win_rate())


def hourly_performance(
    profits: DataFrame, opening: DataFrame | None = None
) -> DataFrame:
    """Return each account's cumulative totals at the end of every hour in which it traded.

    ``opening`` holds at most one earlier result per account to resume from; it is included in the output.
    """
    return _running_performance(profits, utc_hour("traded_at"), "hour_start", opening)


def daily_model_weights(profits: DataFrame) -> DataFrame:
    """Return the end-of-day blend weights for each day from an account's first trade to its last.

    A day with a win rate below 0.5 multiplies the ensemble's weight by 0.9 and the others by 1.1;
    any other day does the reverse. The weights are then normalised. The other models keep their
    proportions, so only the ensemble's odds change, and its log-odds are a running sum.
    """
    daily_series = Series(("account_id",), ("trade_date",))
    day = F.col("trade_date")
    shift = F.log(F.when(F.col("win_rate") < 0.5, 0.9 / 1.1).otherwise(1.1 / 0.9))
    other_weight = 1 - MODEL_WEIGHTS["ensemble"]
    log_odds = F.log(F.lit(MODEL_WEIGHTS["ensemble"] / other_weight)) + F.sum(
        shift
    ).over(daily_series.so_far)

    def get_weight(model: str) -> Column:
        if model == "ensemble":
            return logistic(F.col("log_odds"))
        return logistic(-F.col("log_odds")) * MODEL_WEIGHTS[model] / other_weight

    return (
        _running_performance(profits, utc_day("traded_at"), "trade_date")
        .withColumn("until", F.coalesce(F.date_sub(daily_series.lead(day), 1), day))
        .withColumn("trade_date", explode_range(day, F.col("until")))
        .withColumn("log_odds", log_odds)
        .select(
            "account_id",
            day,
            "win_rate",
            *[get_weight(m).alias(f"{m}_weight") for m in MODEL_WEIGHTS],
        )
    )


def daily_losses(profits: DataFrame, limit: float = DAILY_LOSS_LIMIT) -> DataFrame:
    """Return total losses per account and day, and the time they first exceeded ``limit``."""
    series = Series(("account_id", "trade_date"), TRADE_SERIES.order)
    df = profits.withColumn("trade_date", utc_day("traded_at")).select(
        *series.keys, *series.order, "profit"
    )
    return (
        Blocks.plan(df, series)
        .with_running_sums(df, {"lost": F.least("profit", F.lit(0.0))})
        .groupBy(*series.keys)
        .agg(
            F.count("*").alias("trade_count"),
            F.min("lost").alias("loss"),
            null_to_false(F.min("lost") < -limit).alias("limit_hit"),
            F.min(F.when(F.col("lost") < -limit, F.col("traded_at"))).alias("hit_at"),
        )
    )


def breached_stops(trades: DataFrame, last_prices: DataFrame) -> DataFrame:
    """Return trades whose recorded stop-loss is hit at the last price, with their unrealised profit."""
    price = F.col("last_price")
    stop = finite_or_null("stop_loss")
    is_breached = F.when(F.col("side") == "buy", price <= stop).otherwise(price >= stop)
    open_profit = ((price - F.col("price")) * _signed_size()).alias("open_profit")
    breached = lookup(trades, last_prices, MARKET_SERIES.keys).filter(is_breached)
    return breached.select(
        "trade_id", *ACCOUNT_MARKET_KEYS, "side", "stop_loss", price, open_profit
    )


def net_holdings(trades: DataFrame) -> DataFrame:
    """Return the net ``quantity`` (bought minus sold) per account and market."""
    return trades.groupBy(*ACCOUNT_MARKET_KEYS).agg(
        F.sum(_signed_size()).alias("quantity")
    )


def value_rollup(holdings: DataFrame, last_prices: DataFrame) -> DataFrame:
    """Roll up the value of each account's holdings at market, venue and account level."""
    scope = F.when(F.grouping("venue") == 1, "account").when(
        F.grouping("symbol") == 1, "venue"
    )
    grouping_sets = [ACCOUNT_MARKET_KEYS[:depth] for depth in (1, 2, 3)]
    return (
        lookup(holdings, last_prices, MARKET_SERIES.keys, "left")
        .groupingSets(grouping_sets, *ACCOUNT_MARKET_KEYS)
        .agg(
            scope.otherwise("market").alias("scope"),
            null_to_zero(F.sum(F.col("quantity") * F.col("last_price"))).alias(
                "total_value"
            ),
            F.count("*").alias("market_count"),
            F.count_if(F.col("last_price").isNull()).alias("unpriced_count"),
        )
        .fillna("", list(MARKET_SERIES.keys))
        .select(
            "account_id",
            "scope",
            *MARKET_SERIES.keys,
            "total_value",
            "market_count",
            "unpriced_count",
        )
    )
