"""Streaming jobs for crypto accounts: order validation, the paper ledger, loss limits, performance and pauses."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tickloom.functions.series import MARKET_SERIES, Series
from tickloom.functions.text import format_percent
from tickloom.functions.times import DAY_MS, HOUR_MS, period_start, add_seconds, utc_day
from tickloom.operators.accounts import bot_trades, guards, ledger
from tickloom.operators.accounts.ledger import ACCOUNT_MARKET_KEYS
from tickloom.operators.alerts import large_order_alerts, with_message
from tickloom.operators.prices.bars import clean_candles, resample_bars, last_bars
from tickloom.operators.scaling.joins import latest_per_key, lookup, union_all
from tickloom.session import run_concurrently, get_job_dir, materialize
from tickloom.sources.store import (
    KeyedTable,
    Table,
    scope_to_keys,
    scope_since,
    build_range_filter,
)
from tickloom.streaming.history import TradeHistory, get_start_times
from tickloom.streaming.runner import DEFAULT_DELIVERIES, on_each_batch, replay_tables


def _order_table(spark: SparkSession, folder: str, name: str) -> Table:
    return Table(spark, f"{folder}/{name}", arrange=lambda df: df.orderBy("order_id"))


def _append_new_orders(table: Table, orders: DataFrame, batch_label: str) -> DataFrame:
    """Append orders not already in the table, skipping files whose ID range cannot contain a match."""
    deduplicated = orders.dropDuplicates(["order_id"])
    return table.append_new(
        deduplicated,
        ["order_id"],
        batch_label,
        lambda df: df.filter(build_range_filter(orders, "order_id")),
    )


def keep_order_screening(orders: DataFrame, folder: str) -> DataStreamWriter:
    """Deduplicate orders, append them to the order table or quarantine, and alert on large orders."""
    accepted, quarantine, alerts = (
        _order_table(orders.sparkSession, folder, name)
        for name in ("orders", "quarantine", "alerts")
    )

    def process_batch(batch_label: str, validated: DataFrame) -> None:
        valid = _append_new_orders(
            accepted,
            validated.filter(F.col("problem").isNull()).drop("problem"),
            batch_label,
        )
        _append_new_orders(
            quarantine, validated.filter(F.col("problem").isNotNull()), batch_label
        )
        alerts.append(large_order_alerts(valid), batch_label)

    return on_each_batch(folder, process_batch, ledger.validate_orders(orders))


def stream_order_screening(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    deliveries: int = DEFAULT_DELIVERIES,
) -> DataFrame:
    """Validate streaming order requests and return those that are malformed or large.

    Validates only the order itself, not the account's balances. Writes valid orders to ``orders``,
    invalid ones to ``quarantine``, and ``alerts`` for orders of more than 1000 units.
    """
    folder = get_job_dir(spark, "stream_order_screening", output_dir)
    replay_tables(
        keep_order_screening, spark, data_dir, folder, deliveries, "paper_orders"
    )
    flagged = union_all(
        Table(spark, f"{folder}/{name}").read() for name in ("quarantine", "alerts")
    )
    finding = F.coalesce("problem", F.lit("large")).alias("finding")
    return flagged.select("order_id", *ACCOUNT_MARKET_KEYS, "side", "amount", finding)


def _balance_table(spark: SparkSession, folder: str) -> KeyedTable:
    return KeyedTable(spark, f"{folder}/balances", ACCOUNT_MARKET_KEYS)


def keep_paper_ledger(orders: DataFrame, folder: str) -> DataStreamWriter:
    """Execute each batch of orders against the stored balances and append the fills to the trade history.

    An account's orders must first arrive in ID order because fills cannot be reversed. An out-of-order
    record is dropped as a duplicate if it is already in ``ledger``, and quarantined otherwise.
    """
    balances = _balance_table(orders.sparkSession, folder)
    ledger_table, history, quarantine = (
        _order_table(orders.sparkSession, folder, name)
        for name in ("ledger", "trade_history", "quarantine")
    )

    def process_batch(batch_label: str, batch: DataFrame) -> None:
        opening_balances = None
        out_of_order = batch.limit(0)
        if balances.exists:
            opening_balances = materialize(
                balances.read(scope_to_keys(batch.select("account_id")))
            )
            batch, stale_orders = ledger.split_at_last_order(batch, opening_balances)
            processed_orders = ledger_table.read().filter(
                build_range_filter(stale_orders, "order_id")
            )
            out_of_order = stale_orders.join(processed_orders, "order_id", "left_anti")
        _append_new_orders(
            quarantine,
            out_of_order.withColumn("problem", F.lit("out_of_order")),
            batch_label,
        )
        executed = ledger_table.append(
            ledger.execute_orders(batch, opening_balances), batch_label
        )
        history.append(
            executed.filter(F.col("status") == "filled").drop("problem", "status"),
            batch_label,
        )
        balances.upsert(ledger.balances(executed, opening_balances), batch_label)

    return on_each_batch(folder, process_batch, orders)


def stream_paper_ledger(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    deliveries: int = DEFAULT_DELIVERIES,
) -> DataFrame:
    """Update each paper account's cash and holdings from a stream of orders.

    Applies the same rules as ``paper_order_ledger``. Returns one row per account and market. Writes
    ``balances``, ``ledger``, ``trade_history`` and a ``quarantine`` table of out-of-order records.
    """
    folder = get_job_dir(spark, "stream_paper_ledger", output_dir)
    replay_tables(
        keep_paper_ledger, spark, data_dir, folder, deliveries, "paper_orders"
    )
    return ledger.statements(_balance_table(spark, folder).read())


def _get_first_changed_periods(trades: DataFrame, period_ms: int) -> DataFrame:
    """Return the start of each account's earliest period affected by the trades, as ``traded_at``."""
    start = period_start(F.unix_millis(F.min("traded_at")), period_ms)
    return trades.groupBy("account_id").agg(start.alias("traded_at"))


def _daily_table(spark: SparkSession, folder: str, name: str) -> KeyedTable:
    return KeyedTable(spark, f"{folder}/{name}", ["account_id", "trade_date"])


def keep_daily_loss(trades: DataFrame, folder: str) -> DataStreamWriter:
    """Maintain daily losses per account, with one alert for each day that exceeds the limit."""
    spark = trades.sparkSession
    history = TradeHistory(spark, folder)
    losses = _daily_table(spark, folder, "losses")
    alerts = _daily_table(spark, folder, "alerts")

    def process_batch(batch_label: str, batch: DataFrame) -> None:
        start_times = _get_first_changed_periods(
            history.merge(bot_trades.filter_valid_trades(batch), batch_label), DAY_MS
        )
        daily_losses = losses.upsert(
            bot_trades.daily_losses(
                history.trades.read(scope_since(start_times, "traded_at"))
            ),
            batch_label,
        )
        over_limit = daily_losses.filter("limit_hit").select(
            "account_id", "trade_date", "hit_at"
        )
        template = "Account %d passed its daily loss limit on %s"
        loss_alerts = with_message(
            over_limit,
            "Daily loss",
            template,
            "account_id",
            F.col("trade_date").cast("string"),
        )
        start_dates = start_times.select(
            "account_id", utc_day("traded_at").alias("trade_date")
        )
        alerts.sync(loss_alerts, scope_since(start_dates, "trade_date"), batch_label)

    return on_each_batch(folder, process_batch, trades)


def stream_daily_loss(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    deliveries: int = DEFAULT_DELIVERIES,
) -> DataFrame:
    """Track each account's daily losses from a trade stream and flag days that exceed the limit.

    Gains do not offset losses, and the limit is 5% of the starting balance. Returns one row per account
    and UTC day. Writes ``losses`` and ``alerts``.
    """
    folder = get_job_dir(spark, "stream_daily_loss", output_dir)
    replay_tables(keep_daily_loss, spark, data_dir, folder, deliveries, "bot_trades")
    return _daily_table(spark, folder, "losses").read()


def _update_table(spark: SparkSession, folder: str) -> KeyedTable:
    return KeyedTable(spark, f"{folder}/updates", ["account_id", "hour_start"])


def keep_performance_updates(trades: DataFrame, folder: str) -> DataStreamWriter:
    """Incrementally update each account's hourly running totals from its last unchanged hour.

    Opening totals come from ``latest_updates`` or, for a late trade, the next stored hour's ``previous`` column.
    This avoids reading hours before the batch's earliest change.
    """
    history = TradeHistory(trades.sparkSession, folder)
    updates = _update_table(trades.sparkSession, folder)
    latest_updates = KeyedTable(
        trades.sparkSession, f"{folder}/latest_updates", ["account_id"]
    )
    hourly_series = Series(("account_id",), ("hour_start",))
    state_cols = ("hour_start", "trade_count", "total_profit", "wins")

    def process_batch(batch_label: str, batch: DataFrame) -> None:
        start_times = _get_first_changed_periods(
            history.merge(bot_trades.filter_valid_trades(batch), batch_label), HOUR_MS
        )
        opening_totals = None
        if latest_updates.exists:
            affected_hours = updates.read(
                scope_since(
                    start_times.withColumnRenamed("traded_at", "hour_start"),
                    "hour_start",
                )
            )
            candidates = union_all(
                [
                    affected_hours.select("account_id", "previous.*"),
                    latest_updates.read(),
                ]
            ).join(start_times, "account_id")
            opening_totals = last_bars(
                candidates.filter(F.col("hour_start") < F.col("traded_at")),
                hourly_series,
            )
        totals = bot_trades.hourly_performance(
            history.trades.read(scope_since(start_times, "traded_at")), opening_totals
        )
        with_previous = totals.withColumn(
            "previous", hourly_series.lag(F.struct(*state_cols))
        )
        recomputed = (
            with_previous.join(start_times, "account_id")
            .filter("hour_start >= traded_at")
            .drop("traded_at")
        )
        template = "Total profit %.2f, win rate %s"
        values = ("total_profit", format_percent(F.col("win_rate")))
        upserted = updates.upsert(
            with_message(recomputed, "Performance", template, *values), batch_label
        )
        latest_updates.upsert(
            last_bars(upserted.select("account_id", *state_cols), hourly_series),
            batch_label,
        )

    return on_each_batch(folder, process_batch, trades)


def stream_performance_updates(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    deliveries: int = DEFAULT_DELIVERIES,
) -> DataFrame:
    """Publish each account's running profit and win rate per hour from a trade stream.

    Returns one row per account and hour with a trade; a late trade also updates all subsequent hours.
    Writes ``updates``, with a message for each row.
    """
    folder = get_job_dir(spark, "stream_performance_updates", output_dir)
    replay_tables(
        keep_performance_updates, spark, data_dir, folder, deliveries, "bot_trades"
    )
    return (
        _update_table(spark, folder)
        .read()
        .drop("wins", "previous", "subject", "message")
    )


def _pause_table(spark: SparkSession, folder: str) -> KeyedTable:
    return KeyedTable(spark, f"{folder}/pauses", [*ACCOUNT_MARKET_KEYS, "resumes_at"])


def keep_circuit_breaker(
    candles: DataFrame,
    trades: DataFrame,
    folder: str,
    *,
    max_move: float = 0.1,
    pause_seconds: int = 3600,
    timeframe: str | None = None,
) -> DataStreamWriter:
    """Recompute each market's breaches and pauses starting from its earliest changed bar or trade.

    Each breach stores the running totals of its pause, so an active pause can continue from its latest breach.
    If ``timeframe`` is set, candles are resampled to it. An incomplete bar is evaluated on its latest close,
    and its pause is retracted if the price reverts.
    """
    spark = candles.sparkSession
    bar_seconds = guards.bar_length(timeframe)
    history = TradeHistory(spark, folder)
    pauses = _pause_table(spark, folder)
    bars = KeyedTable(
        spark, f"{folder}/bars", [*MARKET_SERIES.keys, MARKET_SERIES.time], "row_id"
    )
    breaches = KeyedTable(
        spark, f"{folder}/breaches", [*ACCOUNT_MARKET_KEYS, "checked_at"]
    )

    def process_batch(
        batch_label: str, raw_candles: DataFrame, raw_trades: DataFrame
    ) -> None:
        new_bars, new_trades = run_concurrently(
            spark,
            [
                lambda: bars.upsert(clean_candles(raw_candles), batch_label),
                lambda: history.merge(
                    bot_trades.filter_valid_trades(raw_trades), batch_label
                ),
            ],
        )
        shifted_trades = new_trades.withColumn(
            MARKET_SERIES.time, add_seconds("traded_at", -bar_seconds)
        )
        start_times = materialize(
            get_start_times(union_all([new_bars, shifted_trades]), MARKET_SERIES)
        )
        if timeframe:
            start_times = start_times.withColumn(
                MARKET_SERIES.time,
                period_start(F.unix_millis(MARKET_SERIES.time), 1000 * bar_seconds),
            )
        affected_bars = bars.read(scope_since(start_times, MARKET_SERIES.time))

        def get_first_check_times(
            time_col: str, lookback_seconds: int = 0
        ) -> DataFrame:
            return start_times.select(
                *MARKET_SERIES.keys,
                guards.bar_end(bar_seconds - lookback_seconds).alias(time_col),
            )

        market_scope = scope_to_keys(start_times.select(*MARKET_SERIES.keys))
        detected_breaches = guards.price_breaches(
            history.trades.read(
                scope_since(get_first_check_times("traded_at"), "traded_at")
            ),
            history.latest.read(market_scope),
            (
                resample_bars(affected_bars, 1000 * bar_seconds)
                if timeframe
                else affected_bars
            ),
            max_move,
            bar_seconds,
        )
        initial_state = None
        recompute_scope = scope_since(get_first_check_times("checked_at"), "checked_at")
        if breaches.exists:
            recent_breaches = breaches.read(
                scope_since(
                    get_first_check_times("checked_at", pause_seconds), "checked_at"
                )
            )
            prior_breaches = lookup(
                recent_breaches,
                get_first_check_times("first_check"),
                MARKET_SERIES.keys,
            ).filter("checked_at < first_check")
            initial_state = latest_per_key(
                prior_breaches, ACCOUNT_MARKET_KEYS, "checked_at"
            )
        running_totals = materialize(
            guards.with_pauses_so_far(detected_breaches, initial_state, pause_seconds)
        )
        breaches.sync(recompute_scope(running_totals), recompute_scope, batch_label)
        pause_totals = latest_per_key(
            running_totals, [*ACCOUNT_MARKET_KEYS, "paused_at"], "checked_at"
        )
        pause_totals = pause_totals.select(
            *ACCOUNT_MARKET_KEYS, "paused_at", "resumes_at", "breach_count", "max_move"
        )
        pauses.sync(
            pause_totals,
            scope_since(get_first_check_times("resumes_at"), "resumes_at"),
            batch_label,
        )

    return on_each_batch(folder, process_batch, candles, trades)


def stream_circuit_breaker(
    spark: SparkSession,
    data_dir: str,
    *,
    max_move: float = 0.1,
    pause_seconds: int = 3600,
    timeframe: str | None = None,
    output_dir: str | None = None,
    deliveries: int = DEFAULT_DELIVERIES,
) -> DataFrame:
    """Pause an account in a market for an hour when the price moves more than 10% from its last trade.

    Checks at each bar close, with the same settings as ``circuit_breaker_history``. Returns one row per
    account, market and pause. Writes ``breaches`` and ``pauses``.
    """
    folder = get_job_dir(spark, "stream_circuit_breaker", output_dir)
    job = partial(
        keep_circuit_breaker,
        max_move=max_move,
        pause_seconds=pause_seconds,
        timeframe=timeframe,
    )
    replay_tables(job, spark, data_dir, folder, deliveries, "candles", "bot_trades")
    return _pause_table(spark, folder).read()
