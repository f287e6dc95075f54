"""Tests for the paginated exchange source and the bucketed bar table: requests, storage, scans and shuffles."""

import json
import re
from dataclasses import dataclass
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from tests.compare import assert_rows_equal, to_tuples
from tests.jobs import CRASH_MESSAGE, of
from tests.plain.data import EPOCH, HOUR
from tickloom.functions.series import MARKET_SERIES
from tickloom.functions.times import HOUR_MS
from tickloom.operators.prices.bars import PRICE_COLUMNS
from tickloom.plans import bar_history, markets
from tickloom.plans.inputs import InputTables
from tickloom.sources.bar_table import BarTable
from tickloom.sources.exchange import market_partition, read_exchange
from tickloom.sources.store import Table
from tickloom.streaming.runner import run_available_now

HOURS = {"LONG": [*range(7), *range(2000, 2005)], "SHORT": [3], "NONE": []}


@dataclass(frozen=True)
class LoggingExchange:
    """Fake exchange that logs requests and serves the ``HOURS`` before ``now``, capped at three bars per page."""

    log: Path
    now: int = 9999
    fails_at: int | None = None

    def page(self, venue, symbol, cursor_ms, limit):
        if cursor_ms // HOUR_MS == self.fails_at:
            raise OSError(CRASH_MESSAGE)
        with self.log.open("a") as log_file:
            log_file.write(json.dumps([symbol, cursor_ms]) + "\n")
        hours = [
            hour
            for hour in HOURS[symbol]
            if cursor_ms <= hour * HOUR_MS and hour < self.now
        ][: min(limit, 3)]
        return pa.table(
            {
                "open_ms": [hour * HOUR_MS for hour in hours],
                **dict.fromkeys([*PRICE_COLUMNS, "volume"], hours),
            }
        )

    def final_before(self):
        return self.now * HOUR_MS

    def requests(self):
        return sorted(
            tuple(json.loads(line)) for line in self.log.read_text().splitlines()
        )


@pytest.fixture
def cursors(spark):
    schema = "venue string, symbol string, page int, cursor_ms long"
    return spark.createDataFrame(
        [("v", symbol, 0, 0) for symbol in HOURS], schema
    ).coalesce(1)


def cursors_after(*hours):
    return [("LONG", hour * HOUR_MS + 1) for hour in hours]


def read_stored_hours(spark, output_dir):
    bars = BarTable(spark, str(output_dir), MARKET_SERIES).read().collect()
    return {
        symbol: sorted(bar.volume for bar in bars if bar.symbol == symbol)
        for symbol in HOURS
    }


def test_pagination_stops_only_on_empty_page(cursors, tmp_path):
    exchange = LoggingExchange(tmp_path / "log")
    pages_df = read_exchange(exchange, cursors, page_size=5).select(
        "symbol", "page", F.col("volume").cast("int")
    )
    assert_rows_equal(
        pages_df.toArrow(),
        [
            (s, i // 3, hour)
            for s, hours in HOURS.items()
            for i, hour in enumerate(hours)
        ],
    )
    other_requests = [("NONE", 0), ("SHORT", 0), ("SHORT", 3 * HOUR_MS + 1)]
    assert exchange.requests() == [
        ("LONG", 0),
        *cursors_after(2, 5, 2001, 2004),
        *other_requests,
    ]


def test_filter_pushdown_limits_page_requests(cursors, tmp_path):
    exchange = LoggingExchange(tmp_path / "log")
    predicate = f"venue = 'v' AND symbol IN ('LONG', 'X') AND open_ms > {HOUR_MS} AND open_ms <= {5 * HOUR_MS}"
    bars = (
        read_exchange(exchange, cursors)
        .filter(f"{predicate} AND volume != 3")
        .collect()
    )
    assert [bar.volume for bar in bars] == [
        2,
        4,
        5,
    ] and exchange.requests() == cursors_after(1, 4)


def test_download_resumes_from_cursors_without_duplicates(
    spark, cursors, tmp_path, monkeypatch
):
    def download(exchange, **options):
        return bar_history.download_history(
            exchange, cursors, str(tmp_path), start=EPOCH, pages_per_wave=2, **options
        )

    def fail_cursor_append(table, rows, label=None):
        if read_stored_hours(spark, tmp_path)["LONG"]:
            raise OSError(CRASH_MESSAGE)
        return original_append(table, rows, label)

    original_append = Table.append
    with monkeypatch.context() as patch, pytest.raises(OSError, match=CRASH_MESSAGE):
        patch.setattr(Table, "append", fail_cursor_append)
        download(LoggingExchange(tmp_path / "first"), end=EPOCH + 3 * HOUR)
    assert read_stored_hours(spark, tmp_path)["LONG"] == [0, 1, 2, 3]
    with pytest.raises(PythonException, match=CRASH_MESSAGE):
        download(LoggingExchange(tmp_path / "second", fails_at=2001))

    pages = (
        download(resumed := LoggingExchange(tmp_path / "third"))
        .select("symbol", "page", "bar_count")
        .toArrow()
    )
    assert resumed.requests() == [
        *cursors_after(5, 2001, 2004),
        ("NONE", 0),
        ("SHORT", 3 * HOUR_MS + 1),
    ]
    page_sizes = {"LONG": [3, 3, 3, 3, 0], "SHORT": [1, 0], "NONE": [0]}
    assert_rows_equal(
        pages,
        [
            (symbol, *page)
            for symbol, sizes in page_sizes.items()
            for page in enumerate(sizes)
        ],
    )
    assert read_stored_hours(spark, tmp_path) == HOURS


def test_polling_fetches_only_bars_finalized_since_last_run(spark, cursors, tmp_path):
    for now in (5, 2003):
        exchange = LoggingExchange(tmp_path / str(now), now)
        run_available_now(
            spark,
            bar_history.write_polled_bars(
                exchange, cursors, str(tmp_path), start=EPOCH
            ),
            str(tmp_path),
        )
        assert read_stored_hours(spark, tmp_path) == {
            s: [hour for hour in hours if hour < now] for s, hours in HOURS.items()
        }
    assert min(cursor for _, cursor in exchange.requests()) == 5 * HOUR_MS


def write_archive(spark, data_dir, output_dir):
    bars_df = (
        InputTables(spark, data_dir)
        .market_bars()
        .withColumn("open_ms", F.unix_millis("bar_time"))
    )
    bars_df.select("*", market_partition()).write.parquet(
        f"{output_dir}/archive", partitionBy="market"
    )
    return f"{output_dir}/archive"


def run_archive_download(spark, data_dir, *, output_dir):
    archive_path = write_archive(spark, data_dir, output_dir)
    return bar_history.download_archive(
        spark, archive_path, output_dir, page_size=65, table="downloaded"
    )


def run_archive_poll(spark, data_dir, *, output_dir):
    return bar_history.poll_archive(
        spark, write_archive(spark, data_dir, output_dir), output_dir, page_size=700
    )


def test_market_fetches_are_distributed_across_all_partitions(spark, tmp_path):
    markets_df = (
        spark.range(400)
        .selectExpr("string(id % 200) AS venue", "'SHORT' AS symbol")
        .distinct()
    )
    cursors_df = markets_df.withColumns({"page": F.lit(0), "cursor_ms": F.lit(0)})
    partition_ids = (
        read_exchange(LoggingExchange(tmp_path / "log"), cursors_df)
        .select(F.spark_partition_id())
        .collect()
    )
    assert (len(partition_ids), len(set(partition_ids))) == (200, 8)
