"""Ingestion jobs that validate raw data and write it to tables."""

from collections.abc import Sequence
from datetime import datetime
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.numeric import null_to_false
from tickloom.functions.series import MARKET_SERIES, STOCK_SERIES, Series
from tickloom.functions.times import timestamp_literal, timeframe_ms
from tickloom.operators import news
from tickloom.operators.portfolios.configs import resolve_symbols, unusable_configs
from tickloom.operators.prices.bars import (
    clean_candles,
    clean_stock_bars,
    resample_bars,
    get_invalid_rows,
)
from tickloom.operators.prices.indicators import WARM_UP_BARS
from tickloom.operators.prices.regimes import DAILY_INDICATORS
from tickloom.operators.prices.ticks import aggregate_ticks_to_bars
from tickloom.operators.scaling.joins import union_all
from tickloom.plans.inputs import InputTables, get_bar_table
from tickloom.session import run_concurrently, get_job_dir, materialize
from tickloom.sources.formats import CSV
from tickloom.sources.order_log import parse_lines
from tickloom.sources.store import Table, publish, publish_all
from tickloom.streaming.history import IndicatorHistory

HISTORY_START = datetime(2022, 1, 1)
FIRST_UPDATE = datetime(2023, 12, 1)

_HISTORY_SCHEMA = """venue string, symbol string, bar_time timestamp, open_price double,
    high_price double, low_price double, close_price double, volume double"""


def _split_into_loads(raw_df: DataFrame, num_loads: int) -> dict[str, DataFrame]:
    """Split rows into ``num_loads`` equal-width ``fetched_at`` ranges, keyed by a range label."""
    if num_loads < 1:
        raise ValueError("at least one load is needed")
    fetched_micros = F.unix_micros("fetched_at")
    low, high = (
        bound or 0
        for bound in raw_df.agg(F.min(fetched_micros), F.max(fetched_micros)).first()
    )
    boundaries = [low + (high - low + 1) * i // num_loads for i in range(num_loads + 1)]
    return {
        f"fetched-{start}-{end}": raw_df.filter(
            F.col("fetched_at").between(
                F.timestamp_micros(F.lit(start)), F.timestamp_micros(F.lit(end - 1))
            )
        )
        for start, end in pairwise(boundaries)
    }


def _quarantine_corrupt_records(source_df: DataFrame, output_dir: str) -> DataFrame:
    """Quarantine records that a ``sources.feeds`` reader failed to parse and return the rest."""
    df = materialize(source_df)
    corrupt_df = (
        df.filter(F.col("unreadable").isNotNull()).select("unreadable").distinct()
    )
    Table(df.sparkSession, f"{output_dir}/unreadable").append_new(
        corrupt_df, ["unreadable"]
    )
    return df.filter(F.col("unreadable").isNull()).drop("unreadable")


def _merge_bars(
    raw_df: DataFrame,
    clean_df: DataFrame,
    series: Series,
    output_dir: str,
    *dedup_keys: str,
) -> DataFrame:
    """Upsert a load's cleaned bars and quarantine its invalid rows, deduplicated on ``dedup_keys``."""
    spark = raw_df.sparkSession
    bar_table = get_bar_table(spark, output_dir, series)
    quarantine = Table(spark, f"{output_dir}/quarantine")
    run_concurrently(
        spark,
        [
            lambda: bar_table.upsert(clean_df),
            lambda: quarantine.append_new(get_invalid_rows(raw_df), dedup_keys),
        ],
    )
    return bar_table.read()


def merge_candles(raw_df: DataFrame, output_dir: str) -> DataFrame:
    """Upsert one load of polled candles into the bar table in ``output_dir`` and return that table.

    The row with the highest ``row_id`` is kept, so loads can be replayed or arrive out of order.
    """
    return _merge_bars(
        raw_df,
        clean_candles(raw_df),
        MARKET_SERIES,
        output_dir,
        *MARKET_SERIES.keys,
        "open_ms",
        "row_id",
    )


def merge_polls(source_df: DataFrame, output_dir: str) -> DataFrame:
    """Run ``merge_candles`` on ``feeds.read_candle_responses`` output, quarantining corrupt records."""
    return merge_candles(_quarantine_corrupt_records(source_df, output_dir), output_dir)


def candle_merge(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None, loads: int = 3
) -> DataFrame:
    """Incrementally upsert overlapping exchange polls into one validated table of hourly bars.

    Overlapping polls produce duplicate bars, any of which may be invalid. Returns the latest valid
    record per market and hour. Writes ``bars``, and rejected rows with their reason to ``quarantine``.
    """
    job_dir = get_job_dir(spark, "candle_merge", output_dir)
    for load_df in _split_into_loads(
        InputTables(spark, data_dir).raw("candles"), loads
    ).values():
        bars = merge_candles(load_df, job_dir)
    return bars


def candle_history_backfill(
    spark: SparkSession,
    data_dir: str,
    *,
    start: datetime = HISTORY_START,
    end: datetime | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Backfill each market's hourly history to CSV, resuming after its last saved bar.

    Multi-year downloads can be interrupted, so a rerun appends only the remaining bars. Returns one
    summary row per market, computed from the files in ``history`` rather than from the input.
    """
    job_dir = get_job_dir(spark, "candle_history_backfill", output_dir)
    history = Table(spark, f"{job_dir}/history", CSV, _HISTORY_SCHEMA)
    new_bars = InputTables(spark, data_dir).market_bars(start, end).drop("row_id")
    if history.exists:
        high_watermarks = (
            history.read()
            .groupBy(*MARKET_SERIES.keys)
            .agg(F.max("bar_time").alias("saved"))
        )
        joined_df = new_bars.join(high_watermarks, list(MARKET_SERIES.keys), "left")
        new_bars = joined_df.filter(
            ~null_to_false(F.col("bar_time") <= F.col("saved"))
        ).drop("saved")
    history.append(new_bars)
    return (
        history.read()
        .groupBy(*MARKET_SERIES.keys)
        .agg(
            F.count("*").alias("bar_count"),
            F.min("bar_time").alias("first_time"),
            F.max("bar_time").alias("last_time"),
            F.max_by("close_price", "bar_time").alias("last_close"),
            F.sum("volume").alias("total_volume"),
        )
    )


def ingest_stock_bars(source_df: DataFrame, output_dir: str) -> DataFrame:
    """Upsert the output of ``feeds.read_stock_bar_files`` into the bar table and return that table."""
    raw_df = _quarantine_corrupt_records(source_df, output_dir)
    return _merge_bars(
        raw_df, clean_stock_bars(raw_df), STOCK_SERIES, output_dir, "row_id"
    )


def ingest_news(source_df: DataFrame, output_dir: str) -> DataFrame:
    """Append new articles from ``feeds.read_news_responses`` to the article table and return that table."""
    spark = source_df.sparkSession
    raw_df = _quarantine_corrupt_records(source_df, output_dir)
    deduped_df = raw_df.dropDuplicates(list(news.ARTICLE_KEYS))
    Table(spark, f"{output_dir}/records").append_new(deduped_df, news.ARTICLE_KEYS)
    missing_text_df = deduped_df.filter(~news.has_text())
    Table(spark, f"{output_dir}/quarantine").append_new(
        missing_text_df, news.ARTICLE_KEYS
    )
    text_col = news.article_text().alias("article_text")
    articles = Table(spark, f"{output_dir}/articles")
    articles.append_new(
        news.deduplicate_articles(raw_df, "published_at", text_col, "scores.*"),
        news.ARTICLE_KEYS,
    )
    return articles.read()


def store_run_configs(source_df: DataFrame, output_dir: str) -> DataFrame:
    """Overwrite the stored configs with the successfully parsed rows from ``feeds.read_run_configs``."""
    return publish(
        _quarantine_corrupt_records(source_df, output_dir), f"{output_dir}/records"
    )


def load_run_configs(
    source_df: DataFrame, bars: DataFrame, output_dir: str
) -> DataFrame:
    """Resolve the symbols from ``feeds.read_run_configs`` against ``bars`` and report unusable configs."""
    portfolios = store_run_configs(source_df, output_dir)
    resolved_df = publish(resolve_symbols(portfolios, bars), f"{output_dir}/symbols")
    publish(unusable_configs(portfolios, resolved_df), f"{output_dir}/unusable")
    return resolved_df


def daily_market_update(
    spark: SparkSession,
    data_dir: str,
    *,
    first_update: datetime = FIRST_UPDATE,
    loads: int = 3,
    output_dir: str | None = None,
) -> DataFrame:
    """Build the bar and indicator tables from an initial load, then apply incremental loads.

    Loads completed by a previous run with the same output directory are skipped.
    """
    history = IndicatorHistory(
        spark, get_job_dir(spark, "daily_market_update", output_dir)
    )
    raw_df = InputTables(spark, data_dir).raw("stock_bars")
    is_update = F.col("fetched_at") >= timestamp_literal(first_update)
    for label, load_df in {
        "initial": raw_df.filter(~is_update),
        **_split_into_loads(raw_df.filter(is_update), loads),
    }.items():
        if not history.has(label):
            history.merge(load_df, label)
    indicators = history.indicators.read().filter(F.col("bar_no") >= WARM_UP_BARS)
    return indicators.select("symbol", "bar_date", *DAILY_INDICATORS)


def order_log_ingest(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Parse raw broker logs into typed order events and quarantine invalid lines.

    Returns one row per line, excluding headers and blanks: the parsed event, or the first ``problem`` in
    its fields, time, side, numbers or fill. Writes ``events`` and ``quarantine``, which keeps the raw text.
    """
    job_dir = get_job_dir(spark, "order_log_ingest", output_dir)
    parsed_df = materialize(
        parse_lines(InputTables(spark, data_dir).raw("order_log_lines"))
    )
    is_invalid = F.col("problem").isNotNull()
    events, quarantine = publish_all(
        job_dir,
        events=parsed_df.filter(~is_invalid).drop("raw_line", "problem"),
        quarantine=parsed_df.filter(is_invalid).select(
            "line_id", "run_id", "problem", "raw_line"
        ),
    )
    return events.unionByName(quarantine, allowMissingColumns=True).select(
        *parsed_df.drop("raw_line").columns
    )


def bars_from_ticks(
    spark: SparkSession,
    data_dir: str,
    *,
    timeframes: Sequence[str] = ("1h", "1d"),
    output_dir: str | None = None,
) -> DataFrame:
    """Aggregate ticks into bars per timeframe, resampling shorter bars when they divide the period evenly.

    Provides bars for markets without candles. Returns one row per market, timeframe and UTC period with
    a tick. Ticks in the same millisecond are ordered by id. Writes one table per timeframe.
    """
    job_dir = get_job_dir(spark, "bars_from_ticks", output_dir)
    ticks = InputTables(spark, data_dir).raw("ticks")
    bars_by_timeframe: dict[str, DataFrame] = {}
    for timeframe in sorted(set(timeframes), key=timeframe_ms):
        period_ms = timeframe_ms(timeframe)
        finer_bars = [
            bars
            for finer_timeframe, bars in bars_by_timeframe.items()
            if period_ms % timeframe_ms(finer_timeframe) == 0
        ]
        bars_by_timeframe[timeframe] = publish(
            (
                resample_bars(finer_bars[-1], period_ms)
                if finer_bars
                else aggregate_ticks_to_bars(ticks, period_ms)
            ),
            f"{job_dir}/{timeframe}",
        )
    return union_all(
        bars.select(
            *MARKET_SERIES.keys,
            F.lit(timeframe).alias("timeframe"),
            *bars.drop(*MARKET_SERIES.keys).columns,
        )
        for timeframe, bars in bars_by_timeframe.items()
    )
