"""Emit one notification each time the circuit breaker pauses or resumes an account in a market.

Unlike the pause table that ``stream_circuit_breaker`` updates, notifications cannot be retracted. Each breach
is therefore buffered in keyed state until no earlier one can arrive, and an event-time timer emits the
notifications. Bars from any market advance the watermark, so timers fire even if the paused market goes idle.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import (
    DataStreamWriter,
    StatefulProcessor,
    StatefulProcessorHandle,
)
from pyspark.sql.streaming.stateful_processor import ExpiredTimerInfo, TimerValues

from tickloom.functions.series import MARKET_SERIES
from tickloom.functions.text import format_percent
from tickloom.functions.times import HOUR_MS
from tickloom.operators.accounts import guards
from tickloom.operators.accounts.bot_trades import filter_valid_trades
from tickloom.operators.accounts.ledger import ACCOUNT_MARKET_KEYS
from tickloom.operators.alerts import with_message
from tickloom.operators.prices.bars import is_valid_bar
from tickloom.operators.scaling.joins import union_all
from tickloom.session import get_job_dir, materialize, with_state_store
from tickloom.sources.batch_folder import BatchFolder
from tickloom.sources.store import scope_to_keys, scope_since
from tickloom.sources.tables import read_table
from tickloom.streaming.event_time import EVENT_SHIFT_MS, Gate, event_time
from tickloom.streaming.history import TradeHistory, get_start_times
from tickloom.streaming.poll_feed import POLL_HOURS
from tickloom.streaming.runner import (
    DEFAULT_DELIVERIES,
    append_stage,
    batch_stage,
    replay,
)

_KEY_SCHEMA = "account_id long, venue string, symbol string"
_BREACH_SCHEMA = (
    f"{_KEY_SCHEMA}, times array<long>, moves array<double>, newest_ms long"
)
_PAUSE_SCHEMA = "paused_ms long, resumes_ms long, breach_count long, max_move double"
_NOTICE_SCHEMA = f"""
    {_KEY_SCHEMA}, kind string, notice_at timestamp, paused_at timestamp, breach_count long, max_move double,
    subject string, message string"""


class Pause(NamedTuple):
    """A trading pause and the running totals of its breaches. Times are in epoch milliseconds."""

    paused_ms: int
    resumes_ms: int
    breach_count: int
    max_move: float


@dataclass
class BreakerState:
    """State per account and market: buffered breach moves by timestamp (``waiting``) and the active ``pause``."""

    waiting: dict[int, float]
    pause: Pause | None = None

    @property
    def due_ms(self) -> int | None:
        """The earliest time a breach or pause can be finalized, or ``None`` if the state is empty."""
        times = [*self.waiting, *([self.pause.resumes_ms] if self.pause else [])]
        return min(times) + 1 if times else None

    def add(self, breaches: Iterable[tuple[int, float]]) -> None:
        """Buffer breaches, deduplicating versions of the same bar by keeping the largest move."""
        for time_ms, move in breaches:
            self.waiting[time_ms] = max(move, self.waiting.get(time_ms, move))

    def settle(self, watermark_ms: int, pause_ms: int) -> Iterator[tuple[str, Pause]]:
        """Finalize breaches before ``watermark_ms`` and yield the resulting pause and resume notifications."""
        for time_ms in sorted(
            time_ms for time_ms in self.waiting if time_ms < watermark_ms
        ):
            yield from self._resume(time_ms)
            paused_ms, _, breach_count, max_move = self.pause or (time_ms, None, 0, 0.0)
            self.pause = Pause(
                paused_ms,
                time_ms + pause_ms,
                breach_count + 1,
                max(max_move, self.waiting.pop(time_ms)),
            )
            if not breach_count:
                yield "pause", self.pause
        yield from self._resume(watermark_ms)

    def _resume(self, now_ms: int) -> Iterator[tuple[str, Pause]]:
        if self.pause and self.pause.resumes_ms < now_ms:
            expired_pause, self.pause = self.pause, None
            yield "resume", expired_pause


class BreakerProcessor(StatefulProcessor):
    """Maintain a ``BreakerState`` per key with one timer at its due time, clearing it when its last pause ends."""

    OUTPUT = f"{_KEY_SCHEMA}, kind string, {_PAUSE_SCHEMA}"

    def __init__(self, pause_ms: int):
        self._pause_ms = pause_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._timers = handle
        self._state = handle.getValueState(
            "breaker", f"times array<long>, moves array<double>, {_PAUSE_SCHEMA}"
        )

    def handleInputRows(
        self, key: tuple, rows: Iterator[Row], timerValues: TimerValues
    ) -> Iterator[Row]:
        if breaches := [
            breach for row in rows if row.times for breach in zip(row.times, row.moves)
        ]:
            state = self._load()
            if state.due_ms is not None:
                self._timers.deleteTimer(state.due_ms + EVENT_SHIFT_MS)
            state.add(breaches)
            self._save(state)
        return iter(())

    def handleExpiredTimer(
        self, key: tuple, timerValues: TimerValues, expiredTimerInfo: ExpiredTimerInfo
    ) -> Iterator[Row]:
        state = self._load()
        make_row = Row(*ACCOUNT_MARKET_KEYS, "kind", *Pause._fields)
        transitions = state.settle(
            timerValues.getCurrentWatermarkInMs() - EVENT_SHIFT_MS, self._pause_ms
        )
        notifications = [make_row(*key, kind, *pause) for kind, pause in transitions]
        self._save(state)
        return iter(notifications)

    def _load(self) -> BreakerState:
        times, moves, *pause = self._state.get() or ([], [], None)
        return BreakerState(
            dict(zip(times, moves)), None if pause[0] is None else Pause(*pause)
        )

    def _save(self, state: BreakerState) -> None:
        if state.due_ms is None:
            self._state.clear()
            return
        pause = state.pause or [None] * len(Pause._fields)
        self._state.update(([*state.waiting], [*state.waiting.values()], *pause))
        self._timers.registerTimer(state.due_ms + EVENT_SHIFT_MS)


def get_candle_router(spark: SparkSession, folder: str) -> Gate:
    """Return the router that stores each candle as ``timely``, ``late`` or ``unusable`` (invalid or incomplete)."""
    return Gate(spark, folder, "candles", ["fetched_at", "open_ms", "row_id"])


def _collect_breaches(
    candles: DataFrame, history: TradeHistory, max_move: float
) -> DataFrame:
    """Collect a batch's breaches per account and market, plus a heartbeat row with its latest event time."""
    bars = candles.select(
        *MARKET_SERIES.keys,
        F.timestamp_millis("open_ms").alias(MARKET_SERIES.time),
        "close_price",
    ).distinct()
    start_times = materialize(
        get_start_times(bars, MARKET_SERIES).select(
            *MARKET_SERIES.keys, guards.bar_end().alias("traded_at")
        )
    )
    trades = history.trades.read(scope_since(start_times, "traded_at"))
    latest_trades = history.latest.read(
        scope_to_keys(start_times.select(*MARKET_SERIES.keys))
    )
    breach_list = F.collect_list(
        F.struct(F.unix_millis("checked_at").alias("time_ms"), "move")
    ).alias("found")
    grouped_breaches = (
        guards.price_breaches(trades, latest_trades, bars, max_move)
        .groupBy(*ACCOUNT_MARKET_KEYS)
        .agg(breach_list)
        .select(
            *ACCOUNT_MARKET_KEYS,
            F.col("found.time_ms").alias("times"),
            F.col("found.move").alias("moves"),
        )
        .withColumn("newest_ms", F.array_max("times"))
    )
    heartbeat = candles.agg((F.max("open_ms") + HOUR_MS).alias("newest_ms")).dropna()
    return union_all([grouped_breaches, heartbeat]).fillna(
        {"account_id": 0, "venue": "", "symbol": ""}
    )


def keep_breaker_alerts(
    history: TradeHistory,
    candles: DataFrame,
    folder: str,
    *,
    max_move: float = 0.1,
    pause_seconds: int = 3600,
    wait_hours: int = POLL_HOURS,
) -> list[DataStreamWriter]:
    """Check a candle stream against the trades in ``history`` and append notifications to ``notices``.

    The watermark trails the end of the latest complete bar by ``wait_hours``. Bars ending before it are stored as
    late but not processed. A notification is emitted once the watermark passes its time. Another job may update
    ``history``; a batch reads only trades since its first bar. Each key buffers at most ``wait_hours`` of breaches.
    """
    if pause_seconds < 1 or wait_hours < 0:
        raise ValueError(
            "a pause must last at least a second, and the wait cannot be negative"
        )
    router = get_candle_router(candles.sparkSession, folder)
    bar_end_ms = F.col("open_ms") + HOUR_MS
    breaches = BatchFolder(candles.sparkSession, f"{folder}/breaches", _BREACH_SCHEMA)
    valid_end_ms = F.when(
        is_valid_bar() & (F.unix_millis("fetched_at") >= bar_end_ms), bar_end_ms
    )
    status = F.when(
        F.col("clock") > bar_end_ms + wait_hours * HOUR_MS, "late"
    ).otherwise("timely")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        breaches.write(_collect_breaches(batch, history, max_move), batch_id)

    notification_ms = F.when(F.col("kind") == "pause", F.col("paused_ms")).otherwise(
        F.col("resumes_ms")
    )
    notifications = (
        breaches.stream()
        .withColumn("at", event_time(1000 * F.col("newest_ms")))
        .withWatermark("at", f"{wait_hours} hours")
        .drop("at", "newest_ms")
        .groupBy(*ACCOUNT_MARKET_KEYS)
        .transformWithState(
            BreakerProcessor(1000 * pause_seconds),
            BreakerProcessor.OUTPUT,
            "append",
            "eventtime",
        )
        .withColumns(
            {
                "notice_at": F.timestamp_millis(notification_ms),
                "paused_at": F.timestamp_millis("paused_ms"),
            }
        )
        .drop("paused_ms", "resumes_ms")
    )
    values = "account_id", "kind", "symbol", "venue", format_percent(F.col("max_move"))
    formatted = with_message(
        notifications,
        "Circuit breaker",
        "Account %d: %s trading %s on %s after a move of %s",
        *values,
    )
    return [
        router.keep(candles, valid_end_ms, status),
        batch_stage(router.timely(), folder, "breaches", process_batch),
        append_stage(formatted, folder, "notices"),
    ]


def read_sent_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Read all emitted notifications, including their subject and message."""
    return spark.read.schema(_NOTICE_SCHEMA).parquet(f"{folder}/notices")


def stream_breaker_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    max_move: float = 0.1,
    pause_seconds: int = 3600,
    wait_hours: int = POLL_HOURS,
    output_dir: str | None = None,
    deliveries: int = DEFAULT_DELIVERIES,
) -> DataFrame:
    """Notify an account once when the circuit breaker pauses it in a market, and once when it may resume.

    A bar is a breach if any complete, on-time version closes more than ``max_move`` from the account's last trade.
    A breach during or at the end of a pause extends it. Returns one row per notification (``kind`` pause or resume)
    with the pause's breach totals so far. Writes ``notices``, ``breaches``, and all ``candles`` by arrival status.
    """
    folder = get_job_dir(spark, "stream_breaker_alerts", output_dir)
    session = with_state_store(spark)
    history = TradeHistory(session, folder)
    history.merge(
        filter_valid_trades(read_table(session, data_dir, "bot_trades")), "recorded"
    )
    job = partial(
        keep_breaker_alerts,
        history,
        max_move=max_move,
        pause_seconds=pause_seconds,
        wait_hours=wait_hours,
    )
    candle_source = read_table(session, data_dir, "candles"), F.unix_micros(
        "fetched_at"
    )
    replay(job, folder, {"candles": candle_source}, deliveries)
    return read_sent_notices(spark, folder).drop("subject", "message")
