"""Streaming stock jobs: latest indicators, news-based order proposals, trade reports and portfolio risk."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tickloom.functions.numeric import finite_or_null, null_to_false, null_to_zero
from tickloom.functions.series import STOCK_SERIES
from tickloom.functions.times import utc_day
from tickloom.operators import news
from tickloom.operators.alerts import limit_alerts
from tickloom.operators.backtesting.brackets import propose_brackets
from tickloom.operators.holdings import limits, valuation
from tickloom.operators.holdings.positions import (
    HOLDING_KEYS,
    final_positions,
    stock_trades,
)
from tickloom.operators.prices.bars import clean_stock_bars, last_bars
from tickloom.operators.scaling.joins import union_all
from tickloom.session import run_concurrently, get_job_dir, materialize
from tickloom.sources import trade_report
from tickloom.sources.store import KeyedTable, Table, scope_to_keys, scope_since
from tickloom.sources.tables import read_table
from tickloom.streaming.history import IndicatorHistory, PriceHistory, get_start_times
from tickloom.streaming.runner import DEFAULT_DELIVERIES, on_each_batch, replay_tables

_BAR_KEY = ("symbol", "bar_date")
# Maps each portfolio breach flag to its alert kind and underlying metric column.
_BREACH_FLAGS = {
    "drawdown_breach": ("drawdown", "total_return"),
    "ratio_breach": ("concentration", "top_ratio"),
    "var_breach": ("var", "var_95"),
}


def _current_table(spark: SparkSession, folder: str) -> KeyedTable:
    return KeyedTable(spark, f"{folder}/current", ["symbol"])


def keep_indicators(bars: DataFrame, folder: str) -> DataStreamWriter:
    """Upsert the latest indicator values for the stocks in each batch of bars."""
    history = IndicatorHistory(bars.sparkSession, folder)
    current = _current_table(bars.sparkSession, folder)

    def process_batch(label: str, raw_bars: DataFrame) -> None:
        latest_indicators = last_bars(
            history.merge(raw_bars, label), STOCK_SERIES
        ).select(
            *_BAR_KEY,
            (F.col("bar_no") + 1).cast("bigint").alias("bar_count"),
            *("close_price", "volatility", "rsi", "macd", "atr", "obv"),
        )
        current.upsert(latest_indicators, label)

    return on_each_batch(folder, process_batch, bars)


def stream_indicators(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    deliveries: int = DEFAULT_DELIVERIES,
) -> DataFrame:
    """Maintain each stock's latest indicator values from a stream of daily bars.

    Returns one row per stock, matching the batch indicators of its last bar even after old bars are corrected.
    Writes the latest values to ``current`` and the daily history to ``indicators``.
    """
    folder = get_job_dir(spark, "stream_indicators", output_dir)
    replay_tables(keep_indicators, spark, data_dir, folder, deliveries, "stock_bars")
    return _current_table(spark, folder).read()


def _proposal_table(spark: SparkSession, folder: str) -> KeyedTable:
    return KeyedTable(spark, f"{folder}/proposals", _BAR_KEY)


def keep_news_signals(
    bars: DataFrame, articles: DataFrame, folder: str
) -> DataStreamWriter:
    """Keep bracket order proposals up to date, whether a bar or its headlines arrive first."""
    spark = bars.sparkSession
    stored_bars = KeyedTable(spark, f"{folder}/bars", _BAR_KEY, "row_id")
    headlines = KeyedTable(
        spark, f"{folder}/headlines", [*news.ARTICLE_KEYS, "published_on"]
    )
    proposals = _proposal_table(spark, folder)

    def process_batch(label: str, raw_bars: DataFrame, raw_articles: DataFrame) -> None:
        new_headlines = news.scored_headlines(raw_articles).withColumn(
            "published_on", utc_day("published_at")
        )
        changes = run_concurrently(
            spark,
            [
                lambda: stored_bars.upsert(clean_stock_bars(raw_bars), label),
                lambda: headlines.upsert(new_headlines, label).withColumnRenamed(
                    "published_on", "bar_date"
                ),
            ],
        )
        start_dates = materialize(get_start_times(union_all(changes), STOCK_SERIES))
        lookback_starts = start_dates.select(
            "symbol",
            F.date_sub("bar_date", news.HEADLINE_LOOKBACK_DAYS).alias("published_on"),
        )
        changed_scope = scope_since(start_dates, "bar_date")
        signals = news.with_headline_sentiment(
            stored_bars.read(changed_scope),
            headlines.read(scope_since(lookback_starts, "published_on")),
        )
        proposals.sync(propose_brackets(signals), changed_scope, label)

    return on_each_batch(folder, process_batch, bars, articles)


def stream_news_signals(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    deliveries: int = DEFAULT_DELIVERIES,
) -> DataFrame:
    """Join streaming bars to streaming headlines and propose bracket orders where sentiment is strong.

    Returns one row per bar with a signal, sized at half the budget. A proposal is deleted if later
    headlines contradict it. Writes ``proposals``.
    """
    folder = get_job_dir(spark, "stream_news_signals", output_dir)
    replay_tables(
        keep_news_signals,
        spark,
        data_dir,
        folder,
        deliveries,
        "stock_bars",
        "news_articles",
    )
    return _proposal_table(spark, folder).read()


def keep_trade_reports(reports: DataFrame, folder: str) -> DataStreamWriter:
    """Append each trade once to its portfolio's CSV report and quarantine the remaining rows."""
    spark = reports.sparkSession
    report_table = trade_report.portfolio_reports(spark, f"{folder}/reports")
    quarantine_table = Table(spark, f"{folder}/set_aside")

    def process_batch(label: str, raw_reports: DataFrame) -> None:
        trades = stock_trades(raw_reports)
        report_table.append(
            trade_report.by_portfolio(trades.select(*trade_report.COLUMNS)), label
        )
        quarantine_table.append(
            raw_reports.join(trades.select("report_id"), "report_id", "left_anti"),
            label,
        )

    return on_each_batch(folder, process_batch, reports)


def stream_trade_report(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    deliveries: int = DEFAULT_DELIVERIES,
) -> DataFrame:
    """Write streaming stock orders to per-portfolio reports, then read them back and aggregate them.

    Returns one row per portfolio and stock for broker reconciliation. The CSV files are under ``reports``,
    in one folder per portfolio; rows that are not valid trades are quarantined in ``set_aside``.
    """
    folder = get_job_dir(spark, "stream_trade_report", output_dir)
    replay_tables(
        keep_trade_reports, spark, data_dir, folder, deliveries, "trade_reports"
    )
    trades = stock_trades(
        trade_report.portfolio_reports(spark, f"{folder}/reports").read()
    )
    return trades.groupBy(*HOLDING_KEYS).agg(
        F.count("*").alias("line_count"),
        F.sum("change").alias("shares"),
        null_to_zero(F.sum(F.col("quantity") * finite_or_null("price"))).alias(
            "traded_value"
        ),
        F.max("reported_at").alias("last_reported_at"),
    )


def _risk_table(spark: SparkSession, folder: str) -> KeyedTable:
    return KeyedTable(spark, f"{folder}/risk", ["portfolio_id"])


def _detect_new_breaches(status: DataFrame, previous_status: DataFrame) -> DataFrame:
    """Return alerts for limits that are breached in ``status`` but were not in ``previous_status``."""
    previous_flags = previous_status.select(
        "portfolio_id", F.struct(*_BREACH_FLAGS).alias("was")
    )
    checks = {
        kind: (F.col(metric), F.col(flag) & ~null_to_false(F.col("was")[flag]))
        for flag, (kind, metric) in _BREACH_FLAGS.items()
    }
    return limit_alerts(
        limits.breaches(status.join(previous_flags, "portfolio_id", "left"), **checks)
    )


def keep_risk_monitor(
    portfolios: DataFrame, bars: DataFrame, reports: DataFrame, folder: str
) -> DataStreamWriter:
    """For each batch, revalue the portfolios that traded or that hold a stock whose bars changed."""
    spark = portfolios.sparkSession
    prices = PriceHistory(spark, folder)
    positions = KeyedTable(spark, f"{folder}/positions", HOLDING_KEYS)
    risk = _risk_table(spark, folder)
    alerts = Table(spark, f"{folder}/alerts")

    def update_positions(raw_reports: DataFrame, label: str) -> DataFrame:
        changes = stock_trades(raw_reports).select(*HOLDING_KEYS, "change")
        if positions.exists:
            previous_positions = positions.read(
                scope_to_keys(changes.select(*HOLDING_KEYS))
            )
            changes = changes.unionByName(
                previous_positions.withColumnRenamed("shares", "change")
            )
        return positions.upsert(final_positions(changes), label)

    def process_batch(label: str, raw_bars: DataFrame, raw_reports: DataFrame) -> None:
        new_prices, new_positions = run_concurrently(
            spark,
            [
                lambda: prices.merge(raw_bars, label),
                lambda: update_positions(raw_reports, label),
            ],
        )
        affected_ids = union_all(
            [new_positions, positions.read(scope_to_keys(new_prices.select("symbol")))]
        ).select("portfolio_id")
        portfolio_scope = scope_to_keys(materialize(affected_ids.distinct()))
        affected_positions = positions.read(portfolio_scope)
        symbol_scope = scope_to_keys(
            materialize(affected_positions.select("symbol").distinct())
        )
        holdings = valuation.current_holdings(
            portfolios, affected_positions, prices.last_closes(symbol_scope)
        )
        status = materialize(
            valuation.risk_status(holdings, prices.read(symbol_scope)).drop("liquidity")
        )
        alerts.append(
            _detect_new_breaches(
                status, risk.read(portfolio_scope) if risk.exists else status.limit(0)
            ),
            label,
        )
        risk.sync(status, portfolio_scope, label)

    return on_each_batch(folder, process_batch, bars, reports)


def stream_risk_monitor(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    deliveries: int = DEFAULT_DELIVERIES,
) -> DataFrame:
    """Maintain each portfolio's value and breach flags from streaming bars and trades.

    Returns one row per portfolio with a holding; no orders are placed. Writes ``risk`` and appends to
    ``alerts`` when a limit is newly breached.
    """
    folder = get_job_dir(spark, "stream_risk_monitor", output_dir)
    job = partial(keep_risk_monitor, read_table(spark, data_dir, "portfolios"))
    replay_tables(
        job, spark, data_dir, folder, deliveries, "stock_bars", "trade_reports"
    )
    return _risk_table(spark, folder).read()
