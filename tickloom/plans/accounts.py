"""Crypto account jobs: paper trading, bot performance and rebalancing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.orders import STARTING_BALANCE
from tickloom.operators import alerts
from tickloom.operators.accounts import (
    bot_trades,
    guards,
    ledger,
    milestones,
    paper_session,
)
from tickloom.operators.accounts.exits import find_first_exits
from tickloom.operators.accounts.ledger import ACCOUNT_MARKET_KEYS
from tickloom.operators.portfolios.baskets import rebalance_orders
from tickloom.operators.prices.ticks import last_prices
from tickloom.plans.inputs import InputTables
from tickloom.session import get_job_dir
from tickloom.sources.store import KeyedTable, Table, publish, publish_all


def paper_order_ledger(
    spark: SparkSession,
    data_dir: str,
    *,
    cash: float = STARTING_BALANCE,
    output_dir: str | None = None,
) -> DataFrame:
    """Execute paper orders, rejecting those with insufficient cash or holdings.

    Orders are processed in ID order. Returns one row per order with the resulting cash and position.
    Writes ``ledger``, ``quarantine`` (invalid orders), ``trade_history`` and final ``balances``.
    """
    job_dir = get_job_dir(spark, "paper_order_ledger", output_dir)
    raw_orders = InputTables(spark, data_dir).raw("paper_orders")
    order_ledger = publish(
        ledger.execute_orders(raw_orders, starting_cash=cash), f"{job_dir}/ledger"
    )
    status = F.col("status")
    publish_all(
        job_dir,
        quarantine=order_ledger.filter(status == "invalid").select(
            *raw_orders.columns, "problem"
        ),
        trade_history=order_ledger.filter(status == "filled").select(
            *raw_orders.columns
        ),
        balances=ledger.statements(ledger.balances(order_ledger)),
    )
    return order_ledger.select(
        "order_id", *ACCOUNT_MARKET_KEYS, "status", "cash_after", "position_after"
    )


def paper_account_roi(
    spark: SparkSession,
    data_dir: str,
    *,
    cash: float = STARTING_BALANCE,
    output_dir: str | None = None,
) -> DataFrame:
    """Compute each paper account's value and ROI at the latest prices, alerting once when ROI reaches 10%.

    Returns one row per account that has submitted an order. Holdings in markets without ticks are valued at zero.
    Writes ``accounts`` and ``alerts``.
    """
    inputs = InputTables(spark, data_dir)
    job_dir = get_job_dir(spark, "paper_account_roi", output_dir)
    balances = ledger.balances(
        ledger.execute_orders(inputs.raw("paper_orders"), starting_cash=cash)
    )
    accounts = publish(
        ledger.account_returns(balances, last_prices(inputs.raw("ticks")), cash),
        f"{job_dir}/accounts",
    )
    Table(spark, f"{job_dir}/alerts").append_new(
        alerts.milestone_alerts(accounts), ["account_id"]
    )
    return accounts


def account_milestones(
    spark: SparkSession,
    data_dir: str,
    *,
    cash: float = STARTING_BALANCE,
    output_dir: str | None = None,
) -> DataFrame:
    """Mark paper accounts to market hourly, recording a milestone at each 10% gain over the previous milestone.

    Returns one row per account and hour with a tick, starting at the account's first order. Writes ``values``
    and appends one row per milestone to ``alerts``.
    """
    inputs = InputTables(spark, data_dir)
    job_dir = get_job_dir(spark, "account_milestones", output_dir)
    order_ledger = ledger.execute_orders(inputs.raw("paper_orders"), starting_cash=cash)
    hourly_values = milestones.hourly_values(order_ledger, inputs.raw("ticks"), cash)
    account_values = publish(
        milestones.with_milestones(hourly_values, cash), f"{job_dir}/values"
    )
    Table(spark, f"{job_dir}/alerts").append_new(
        alerts.gain_alerts(account_values), ["account_id", "hour_start"]
    )
    return account_values


def paper_trading_session(
    spark: SparkSession,
    data_dir: str,
    *,
    cycle_hours: int = 6,
    cash: float = STARTING_BALANCE,
    output_dir: str | None = None,
) -> DataFrame:
    """Re-optimise and rebalance each account every ``cycle_hours``, subject to available cash.

    Returns one row per account, cycle and market the account has ever placed an order in. Positions that cannot
    be optimised are held, with the reason in ``basis``. Writes ``trade_history`` and an ``accounts`` summary.
    """
    inputs = InputTables(spark, data_dir)
    job_dir = get_job_dir(spark, "paper_trading_session", output_dir)
    targets = paper_session.cycle_targets(
        inputs.raw("paper_orders"), inputs.market_bars(), cycle_hours
    )
    session = publish(
        paper_session.rebalance_to_targets(targets, cash), f"{job_dir}/session"
    )
    is_trade = F.col("side") != "hold"
    final_value_aggs = [
        F.max_by(name, "cycle_time").alias(name) for name in ("cash", "account_value")
    ]
    account_summary = session.groupBy("account_id").agg(
        F.count_if(is_trade).alias("trade_count"), *final_value_aggs
    )
    publish_all(
        job_dir, trade_history=session.filter(is_trade), accounts=account_summary
    )
    return session


def rebalance_cycle(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Optimise each basket on the latest bars, generate rebalance orders and upsert the holdings.

    Returns one row per basket and market. Buys are funded by sells in the same basket. Writes ``orders``,
    ``holdings`` and, for orders above 1000 units, ``alerts``.
    """
    inputs = InputTables(spark, data_dir)
    job_dir = get_job_dir(spark, "rebalance_cycle", output_dir)
    planned_orders = rebalance_orders(
        inputs.market_bars(), bot_trades.net_holdings(inputs.bot_trades())
    )
    orders = publish(planned_orders, f"{job_dir}/orders")
    new_quantity = (F.col("quantity") + F.col("order_amount")).alias("quantity")
    KeyedTable(spark, f"{job_dir}/holdings", ACCOUNT_MARKET_KEYS).upsert(
        orders.select(*ACCOUNT_MARKET_KEYS, new_quantity)
    )
    order_sizes = orders.select(
        *ACCOUNT_MARKET_KEYS, "side", F.abs("order_amount").alias("amount")
    )
    order_alerts = alerts.large_order_alerts(order_sizes).withColumn(
        "as_of", inputs.market_bars().agg(F.max("bar_time")).scalar()
    )
    Table(spark, f"{job_dir}/alerts").append_new(order_alerts, ["message", "as_of"])
    return orders


def trade_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trade count, total profit and win rate of each bot account.

    A trade realises a profit or loss only when it reverses the account's previous trade in that market, but
    every trade counts towards the win rate.
    """
    inputs = InputTables(spark, data_dir)
    accounts = inputs.raw("bot_trades").select("account_id")
    return bot_trades.account_performance(
        bot_trades.with_profit(inputs.bot_trades()), accounts
    )


def trade_profit_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bot trade with its profit and the account's cumulative profit.

    Provides trade-level detail for ``trade_performance``, for use in a trade history page or profit chart.
    """
    return bot_trades.running_profit(InputTables(spark, data_dir).bot_trades())


def stop_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bot trades whose stop-loss is breached at the current market price.

    Returns one row per breached trade with the result of closing it at that price. See ``trade_exit_scan``
    for when a stop was first hit.
    """
    inputs = InputTables(spark, data_dir)
    return bot_trades.breached_stops(
        inputs.bot_trades(), last_prices(inputs.raw("ticks"))
    )


def trade_exit_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the first tick after each bot trade that hits its stop-loss or take-profit.

    The take-profit is twice as far from the entry price as the stop-loss, which defaults to 1% from entry.
    Returns one row per trade, with outcome ``open`` if neither level was hit.
    """
    inputs = InputTables(spark, data_dir)
    return find_first_exits(inputs.bot_trades(), inputs.raw("ticks"))


def daily_loss_history(
    spark: SparkSession, data_dir: str, *, limit: float = bot_trades.DAILY_LOSS_LIMIT
) -> DataFrame:
    """Compute each account's historical daily losses and when they exceeded the limit.

    Batch equivalent of ``stream_daily_loss``, for backtesting a limit before it goes live.
    """
    return bot_trades.daily_losses(
        bot_trades.with_profit(InputTables(spark, data_dir).bot_trades()), limit
    )


def circuit_breaker_history(
    spark: SparkSession,
    data_dir: str,
    *,
    max_move: float = 0.1,
    pause_seconds: int = 3600,
    timeframe: str | None = None,
) -> DataFrame:
    """Return the trading pauses the circuit breaker would have triggered on historical trades.

    Batch equivalent of ``stream_circuit_breaker``, for backtesting other settings. With a ``timeframe``
    such as ``4h``, prices are checked at the close of those bars instead of hourly.
    """
    inputs = InputTables(spark, data_dir)
    trades_with_profit = bot_trades.with_profit(inputs.bot_trades())
    latest_trades = bot_trades.latest_trades(inputs.bot_trades())
    bar_seconds = guards.bar_length(timeframe)
    breaches = guards.price_breaches(
        trades_with_profit,
        latest_trades,
        inputs.market_bars(timeframe=timeframe),
        max_move,
        bar_seconds,
    )
    return guards.trading_pauses(breaches, pause_seconds)


def model_weight_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's daily model blend weights from its cumulative win rate.

    Weight shifts from the ensemble to the other models while the win rate is below 50%, and shifts back
    when it is higher. Returns one row per account and day.
    """
    return bot_trades.daily_model_weights(
        bot_trades.with_profit(InputTables(spark, data_dir).bot_trades())
    )


def venue_value_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value each account's holdings at the latest prices, rolled up by market, venue and account.

    ``scope`` identifies the aggregation level. Markets without ticks are valued at zero and counted in
    ``unpriced_count``.
    """
    inputs = InputTables(spark, data_dir)
    return bot_trades.value_rollup(
        bot_trades.net_holdings(inputs.bot_trades()), last_prices(inputs.raw("ticks"))
    )
