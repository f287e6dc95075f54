"""Tests that circuit breaker notices are sent once, by timers that survive restarts and reschedule on new breaches."""

from hypothesis import given
from hypothesis import strategies as st
from tests.jobs import of
from tests.plain.data import EPOCH, HOUR
from tests.streams import make_incremental_job
from tickloom.functions.times import HOUR_MS
from tickloom.sources.tables import SCHEMAS
from tickloom.streaming import breaker_alerts
from tickloom.streaming.history import TradeHistory


def make_candle(row_id, end_hour, close, symbol="A"):
    """Build a candle that ends at ``end_hour`` and is fetched ``row_id`` hours after the epoch."""
    return (
        row_id,
        "v",
        symbol,
        (end_hour - 1) * HOUR_MS,
        *[float(close)] * 4,
        1.0,
        EPOCH + row_id * HOUR,
    )


def watch_one_trade(candles, folder):
    spark = candles.sparkSession
    trade = (1, 7, "v", "A", "buy", 100.0, 1.0, None, EPOCH)
    history = TradeHistory(spark, folder)
    if not history.latest.exists:
        history.merge(spark.createDataFrame([trade], SCHEMAS["bot_trades"]), "recorded")
    return breaker_alerts.keep_breaker_alerts(
        history, candles, folder, pause_seconds=7200, wait_hours=1
    )


NOTICE_TIMING_JOB = make_incremental_job(
    watch_one_trade,
    lambda spark, folder: breaker_alerts.read_sent_notices(spark, folder).select(
        "notice_at", "breach_count", "message"
    ),
    candles=[
        [make_candle(10, 1, 120), make_candle(11, 3, 5, "B"), make_candle(12, 99, 500)],
        [
            make_candle(13, 3, 150),
            make_candle(14, 3, 130),
            make_candle(15, 1, 900),
            make_candle(16, 6, 5, "B"),
        ],
        [make_candle(17, 7, 5, "B")],
    ],
)


@given(st.sets(st.integers(0, 40)), st.sets(st.integers(0, 50)), st.integers(1, 5))
def test_notices_do_not_depend_on_when_timers_fire(breach_times, fire_times, pause_ms):
    incremental_state, batch_state = (
        breaker_alerts.BreakerState({time: 1 + time % 3 for time in breach_times})
        for _ in range(2)
    )
    notices = []
    for now_ms in [*sorted(fire_times), 50]:
        notices += incremental_state.settle(now_ms, pause_ms)
        assert incremental_state.due_ms is None or incremental_state.due_ms > now_ms
    assert (
        notices == list(batch_state.settle(50, pause_ms))
        and incremental_state.due_ms is None
    )
    assert sum(
        pause.breach_count for kind, pause in notices if kind == "resume"
    ) == len(breach_times)
