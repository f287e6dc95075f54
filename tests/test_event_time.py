"""Tests that event-time streams emit each result once and on time, account for every row, and evict expired state."""

from datetime import date, timedelta
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.compare import to_tuples
from tests.jobs import of
from tests.plain import event_time as plain
from tests.plain.data import DAY, EPOCH, HOUR
from tests.streams import crashing, make_incremental_job, with_options
from tickloom.functions.times import HOUR_MS
from tickloom.operators.prices import running
from tickloom.session import with_state_store
from tickloom.sources.tables import read_table
from tickloom.streaming import (
    bar_headlines,
    bursts,
    closed_bars,
    poll_feed,
    regime_signals,
)
from tickloom.streaming.runner import replay

MICROSECOND = timedelta(microseconds=1)
JOBS = (
    closed_bars.stream_closed_bars,
    poll_feed.stream_poll_dedup,
    regime_signals.stream_regime_signals,
    bar_headlines.stream_bar_headlines,
    bursts.stream_trade_bursts,
)
CRASH_RECOVERY_CASES = {
    crashing(job, deliveries=4): getattr(plain, job.__name__) for job in JOBS
}


def make_tick(tick_id, hours, symbol="A"):
    return tick_id, "v", symbol, round(hours * HOUR_MS), float(tick_id), 1.0


CLOSED_BARS_JOB = make_incremental_job(
    closed_bars.keep_closed_bars,
    lambda spark, folder: spark.read.schema(
        "symbol string, open_price double, tick_count long"
    ).parquet(f"{folder}/bars"),
    ticks=[
        [
            make_tick(1, 0.5),
            make_tick(1, 0.5),
            make_tick(2, 2 - 1 / HOUR_MS),
            (3, "v", "A", 99 * HOUR_MS, None, 1.0),
        ],
        [
            make_tick(2, 2 - 1 / HOUR_MS),
            make_tick(4, 0.2),
            make_tick(5, 2, "B"),
            make_tick(6, 0.1),
        ],
        [
            make_tick(4, 0.2),
            make_tick(6, 0.1),
            make_tick(7, 0.3, "C"),
            make_tick(8, 1),
            make_tick(9, 9),
        ],
    ],
)


SHORT_WATERMARK_JOB = with_options(
    closed_bars.stream_closed_bars, timeframe="11h", wait_seconds=60
)


def make_polled_candle(hour, close, poll_hour, volume=0.0):
    return (
        poll_hour,
        "v",
        "s",
        hour * HOUR_MS,
        1.0,
        9.0,
        1.0,
        close,
        volume,
        EPOCH + poll_hour * HOUR,
    )


def make_poll_feed_job(*batches):
    def read_emitted_candles(spark, folder):
        return (
            poll_feed.PollFeed(spark, folder)
            .passed.read()
            .selectExpr(f"open_ms div {HOUR_MS}", "close_price")
        )

    return make_incremental_job(
        poll_feed.keep_poll_feed, read_emitted_candles, candles=batches
    )


POLL_FEED_JOB = make_poll_feed_job(
    [
        make_polled_candle(0, 1.0, 1),
        make_polled_candle(0, 1.0, 2),
        make_polled_candle(900, 5.0, 2),
        make_polled_candle(1, None, 2),
    ],
    [
        make_polled_candle(0, 1.0, 3, volume=-0.0),
        make_polled_candle(0, 2.0, 4),
        make_polled_candle(1, 3.0, 4),
        make_polled_candle(49, 4.0, 50),
    ],
    [
        make_polled_candle(0, 1.0, 50),
        make_polled_candle(0, 7.0, 51),
        make_polled_candle(400, 6.0, 401),
    ],
    [make_polled_candle(900, 5.0, 901)],
)


def test_raises_when_watermark_drops_a_row(spark, tmp_path):
    with pytest.raises(ValueError, match="1 rows arrived out of order"):
        make_poll_feed_job(
            [make_polled_candle(400, 1.0, 401)], [make_polled_candle(0, 1.0, 1)]
        )(spark, None, output_dir=str(tmp_path))


@settings(deadline=None, max_examples=25)
@given(st.lists(st.integers(0, 400)))
def test_features_do_not_depend_on_how_bars_are_batched(split_points):
    close = 50 + np.random.default_rng(1).normal(0, 0.5, 400).cumsum().round()
    bars = np.array([close + 1, close - 2, close, 10 * close])
    (expected, _), state, outputs = (
        running.update_indicators(running.Memory(), *bars),
        running.Memory(),
        [],
    )
    for batch in np.split(bars, sorted(split_points), axis=1):
        features, state = running.update_indicators(state, *batch)
        outputs.append(features)
    for name, values in expected.items():
        np.testing.assert_allclose(
            np.concatenate([output[name] for output in outputs]), values, rtol=1e-12
        )


def bar(symbol, day, fetch_hour):
    return (
        fetch_hour,
        symbol,
        date(1970, 1, 1) + day * DAY,
        1.0,
        1.0,
        1.0,
        1.0,
        1,
        EPOCH + fetch_hour * HOUR,
    )


def make_headline(article_id, epoch_offset, symbol="A"):
    return article_id, symbol, EPOCH + epoch_offset, None, None, (0.0, 0.0, 0.0)


def published_headlines(spark, folder):
    reader = spark.read.schema("symbol string, bar_date date, article_ids array<long>")
    return reader.parquet(f"{folder}/bar_headlines").withColumn(
        "bar_date", F.unix_date("bar_date")
    )


HEADLINE_JOIN_JOB = make_incremental_job(
    bar_headlines.keep_bar_headlines,
    published_headlines,
    stock_bars=[
        [bar("A", 10, 1), bar("QUIET", 10, 2)],
        [bar("A", 10, 3)],
        [bar("B", 10, 4), bar("SLOW", 10, 5), bar("A", 10, 6)],
        [bar("A", 11, 7), bar("C", 10, 8), bar("A", 10, 9), bar("A", 30, 10)],
    ],
    news_articles=[
        [
            *(
                make_headline(1, 7 * DAY - MICROSECOND),
                make_headline(2, 7 * DAY),
                make_headline(3, 10 * DAY + MICROSECOND),
            ),
            *(
                make_headline(4, 10 * DAY + HOUR),
                make_headline(5, 10 * DAY - MICROSECOND),
                make_headline(6, 10 * DAY, "B"),
            ),
        ],
        [
            make_headline(2, 7 * DAY),
            *(make_headline(6, 10 * DAY, s) for s in "ABC"),
            make_headline(7, 10 * DAY + 2 * HOUR),
        ],
        [],
        [make_headline(8, 29 * DAY, "B")],
    ],
)


STOCKS = [f"S{number}" for number in range(1000)]
MANY_SYMBOLS_JOB = make_incremental_job(
    bar_headlines.keep_bar_headlines,
    published_headlines,
    stock_bars=[
        [bar(symbol, 10, 1) for symbol in STOCKS[:600]],
        [bar(symbol, 10, 2) for symbol in STOCKS[400:]],
        [bar("NEXT", 12, 3)],
    ],
    news_articles=[
        [
            make_headline(article_id, 9 * DAY, STOCKS[3 * (article_id % 300)])
            for article_id in range(600)
        ],
        [],
        [make_headline(600, 12 * DAY)],
    ],
)


def make_sequential_job(first_table):
    def run(spark, data_dir, *, output_dir):
        session = with_state_store(spark)
        tables = {
            name: read_table(session, data_dir, name).collect()
            for name in ("stock_bars", "news_articles")
        }
        batches = {
            name: [rows, []] if name == first_table else [[], rows]
            for name, rows in tables.items()
        }
        job = make_incremental_job(
            bar_headlines.keep_bar_headlines, bar_headlines.headline_accounts, **batches
        )
        return (
            job(spark, data_dir, output_dir=output_dir).filter("step = 1").drop("step")
        )

    run.__name__ = f"{first_table}_first"
    return run


def trade(hours, symbol="A"):
    return (
        round(10 * hours),
        1,
        "v",
        symbol,
        "buy",
        2.0,
        3.0,
        None,
        EPOCH + hours * HOUR,
    )


BURST_MERGE_JOB = make_incremental_job(
    bursts.keep_trade_bursts,
    lambda *args: bursts.read_current_bursts(*args).selectExpr(
        "unix_seconds(first_at) / 3600", "trade_count", "market_count"
    ),
    bot_trades=[
        [trade(0), trade(3), trade(5, "B"), trade(9)],
        [trade(4)],
        [trade(8.5), trade(20)],
    ],
)


def run_shuffled_bursts(spark, data_dir, *, output_dir):
    trade_source = read_table(with_state_store(spark), data_dir, "bot_trades"), F.hash(
        "trade_id"
    )
    replay(bursts.keep_trade_bursts, output_dir, {"bot_trades": trade_source}, 4)
    return bursts.read_current_bursts(spark, output_dir)
