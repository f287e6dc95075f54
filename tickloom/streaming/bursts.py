"""Sessionize each account's trades into bursts that arbitrarily late trades can extend or merge.

Spark's built-in session windows either drop trades behind a watermark or rewrite all sessions in every batch.
This module stores sessions in keyed state, and each batch accesses only those from its earliest trade onward.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import (
    DataStreamWriter,
    StatefulProcessor,
    StatefulProcessorHandle,
)
from pyspark.sql.streaming.stateful_processor import TimerValues

from tickloom.functions.series import MARKET_SERIES
from tickloom.operators.accounts.bot_trades import filter_valid_trades
from tickloom.operators.scaling.joins import latest_per_key
from tickloom.session import get_job_dir, with_state_store
from tickloom.sources.batch_folder import BatchFolder
from tickloom.streaming.runner import (
    DEFAULT_DELIVERIES,
    append_stage,
    batch_stage,
    replay_tables,
)

_BURST_SCHEMA = "first_us long, last_us long, trade_count long, buy_count long, markets array<string>, traded_value double"
_CHANGELOG_SCHEMA = """
    account_id long, first_at timestamp, last_at timestamp, trade_count long, buy_count long, market_count long,
    traded_value double, revision long, withdrawn boolean"""


class Burst(NamedTuple):
    """Aggregates for a session of trades from ``first_us`` to ``last_us``, in epoch microseconds."""

    first_us: int
    last_us: int
    trade_count: int
    buy_count: int
    markets: list[str]
    traded_value: float

    def joined(self, later: "Burst") -> "Burst":
        return Burst(
            self.first_us,
            max(self.last_us, later.last_us),
            self.trade_count + later.trade_count,
            self.buy_count + later.buy_count,
            sorted({*self.markets, *later.markets}),
            self.traded_value + later.traded_value,
        )


def merge(partial_bursts: Iterable[Burst], gap_us: int) -> list[Burst]:
    """Sort partial bursts by time and merge those at most ``gap_us`` apart."""
    merged = []
    for burst in sorted(partial_bursts):
        within_gap = merged and burst.first_us - merged[-1].last_us <= gap_us
        merged.append(merged.pop().joined(burst) if within_gap else burst)
    return merged


class BurstMerger(StatefulProcessor):
    """Maintain a time-ordered stack of bursts per account, popping only as far back as new trades require."""

    OUTPUT = f"account_id long, {_BURST_SCHEMA}, revision long, withdrawn boolean"

    def __init__(self, gap_us: int):
        self._gap_us = gap_us

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._stack = handle.getMapState("bursts", "height long", _BURST_SCHEMA)
        self._top = handle.getValueState("top", "height long, revision long")

    def handleInputRows(
        self, key: tuple, rows: Iterator[Row], timerValues: TimerValues
    ) -> Iterator[Row]:
        partial_bursts = [Burst(*(row[name] for name in Burst._fields)) for row in rows]
        (height, revision), cutoff_us, reopened = (
            self._top.get() or (0, 0),
            min(partial_bursts).first_us - self._gap_us,
            {},
        )
        while (
            height
            and (burst := Burst(*self._stack.getValue((height,)))).last_us >= cutoff_us
        ):
            self._stack.removeKey((height,))
            reopened[burst.first_us], height = burst, height - 1

        make_row = Row("account_id", *Burst._fields, "revision", "withdrawn")
        for height, burst in enumerate(
            merge([*reopened.values(), *partial_bursts], self._gap_us), height + 1
        ):
            self._stack.updateValue((height,), tuple(burst))
            if reopened.pop(burst.first_us, None) != burst:
                yield make_row(*key, *burst, revision, False)
        yield from (
            make_row(*key, *burst, revision, True) for burst in reopened.values()
        )
        self._top.update((height, revision + 1))


def _preaggregate_trades(raw_trades: DataFrame, gap_us: int) -> DataFrame:
    """Pre-aggregate by ``gap_us`` time bucket to reduce shuffle for hot accounts. A bucket's trades share a burst."""
    time_us = F.unix_micros("traded_at")
    market = F.to_json(F.array(*MARKET_SERIES.keys))
    aggregates = (
        F.min(time_us),
        F.max(time_us),
        F.count("*"),
        F.count_if(F.col("side") == "buy"),
        F.sort_array(F.collect_set(market)),
        F.sum(F.col("price") * F.col("position_size")),
    )
    grouped = filter_valid_trades(raw_trades).groupBy(
        "account_id", (time_us - F.pmod(time_us, F.lit(gap_us))).alias("stretch")
    )
    return grouped.agg(
        *[expr.alias(name) for expr, name in zip(aggregates, Burst._fields)]
    ).drop("stretch")


def keep_trade_bursts(
    trades: DataFrame, folder: str, *, gap_seconds: int = 3600
) -> list[DataStreamWriter]:
    """Append new, updated and retracted bursts to the ``bursts`` changelog after each batch."""
    if gap_seconds < 1:
        raise ValueError("the gap between bursts must be at least a second")
    gap_us = 1_000_000 * gap_seconds
    partial_bursts = BatchFolder(
        trades.sparkSession, f"{folder}/pieces", f"account_id long, {_BURST_SCHEMA}"
    )
    changes = (
        partial_bursts.stream()
        .groupBy("account_id")
        .transformWithState(BurstMerger(gap_us), BurstMerger.OUTPUT, "append", "none")
        .withColumns(
            {
                f"{bound}_at": F.timestamp_micros(f"{bound}_us")
                for bound in ("first", "last")
            }
        )
        .withColumn("market_count", F.size("markets").cast("long"))
        .drop("first_us", "last_us", "markets")
    )
    return [
        batch_stage(
            trades,
            folder,
            "pieces",
            lambda batch, batch_id: partial_bursts.write(
                _preaggregate_trades(batch, gap_us), batch_id
            ),
        ),
        append_stage(changes, folder, "bursts"),
    ]


def read_burst_changelog(spark: SparkSession, folder: str) -> DataFrame:
    """Read every version of each burst, with its per-account ``revision`` and ``withdrawn`` retraction flag."""
    return spark.read.schema(_CHANGELOG_SCHEMA).parquet(f"{folder}/bursts")


def read_current_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest version of each burst, excluding retracted bursts."""
    latest = latest_per_key(
        read_burst_changelog(spark, folder), ["account_id", "first_at"], "revision"
    )
    return latest.filter("NOT withdrawn").drop("revision", "withdrawn")


def stream_trade_bursts(
    spark: SparkSession,
    data_dir: str,
    *,
    gap_seconds: int = 3600,
    output_dir: str | None = None,
    deliveries: int = DEFAULT_DELIVERIES,
) -> DataFrame:
    """Sessionize each account's streaming trades into bursts, merging two when a late trade closes the gap.

    A trade within ``gap_seconds`` of the account's previous trade, in any market, extends the same burst.
    Returns one row per account and burst. Writes ``bursts``.
    """
    folder = get_job_dir(spark, "stream_trade_bursts", output_dir)
    job = partial(keep_trade_bursts, gap_seconds=gap_seconds)
    replay_tables(
        job, with_state_store(spark), data_dir, folder, deliveries, "bot_trades"
    )
    return read_current_bursts(spark, folder)
