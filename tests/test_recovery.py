"""Tests that streaming jobs produce the same tables despite out-of-order input and a crash at every write."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_rows_equal, to_tuples
from tests.jobs import of
from tests.plain.data import EPOCH, HOUR
from tests.streams import make_incremental_job
from tickloom.functions.series import STOCK_SERIES
from tickloom.functions.times import HOUR_MS
from tickloom.sources.store import KeyedTable, Table
from tickloom.sources.tables import SCHEMAS, read_table
from tickloom.streaming import accounts, stocks
from tickloom.streaming.history import BarHistory
from tickloom.streaming.runner import replay

EXPECTED = {}


def test_late_arriving_orders_are_quarantined(spark, tmp_path):
    arrivals = [
        (0, 5, "A"),
        (1, 3, "A"),
        (1, 4, "B"),
        (1, 5, "A"),
        (1, 6, "B"),
        (2, 3, "A"),
    ]
    rows = [
        (order_id, 1, "v", symbol, "buy", 1.0, 10.0, EPOCH, batch_id)
        for batch_id, order_id, symbol in arrivals
    ]
    orders_df = spark.createDataFrame(rows, f"{SCHEMAS['paper_orders']}, batch int")
    replay(
        accounts.keep_paper_ledger,
        str(tmp_path),
        {"orders": (orders_df, F.col("batch"))},
        3,
    )
    filled_df, quarantined_df = (
        Table(spark, f"{tmp_path}/{name}").read()
        for name in ("trade_history", "quarantine")
    )
    assert_rows_equal(
        filled_df.select("order_id", "cash_after").toArrow(), [(5, 9990.0), (6, 9980.0)]
    )
    assert_rows_equal(
        quarantined_df.select("order_id", "problem").toArrow(),
        [(3, "out_of_order"), (4, "out_of_order")],
    )


def test_incremental_load_rereads_only_affected_bars_and_lookback(spark, tmp_path):
    history = BarHistory(spark, str(tmp_path), STOCK_SERIES, lookback=10)

    def merge_and_get_read_dates(row_id, *days):
        bars_df = spark.createDataFrame(
            [("A", day, row_id) for day in days],
            "symbol string, bar_date int, row_id int",
        )
        revision = history.merge(bars_df, f"load-{row_id}", lambda revision: revision)
        return sorted(row.bar_date for row in revision.bars.collect())

    assert len(merge_and_get_read_dates(1, *range(0, 2000, 2))) == 1000
    assert merge_and_get_read_dates(2, 2000) == list(range(1960, 2001, 2))
    assert merge_and_get_read_dates(3, 1901) == sorted([1901, *range(1880, 2001, 2)])
    assert len(merge_and_get_read_dates(4, -5)) == 1003
    assert 11 <= len(merge_and_get_read_dates(5, 2002)) <= 21


def _hourly_trades(hours):
    return [
        (
            hour,
            1,
            "v",
            "s",
            ("buy", "sell")[hour % 2],
            10.0,
            1.0,
            None,
            EPOCH + hour * HOUR,
        )
        for hour in hours
    ]


def _breaching_candles(hours):
    return [(hour, "v", "s", hour * HOUR_MS, *[20.0] * 5, EPOCH) for hour in hours]


@pytest.mark.parametrize(
    ("job", "inputs", "table", "total"),
    [
        (accounts.keep_performance_updates, {}, "updates", "trade_count"),
        (
            accounts.keep_circuit_breaker,
            {"candles": _breaching_candles},
            "pauses",
            "breach_count",
        ),
    ],
)
def test_state_read_per_batch_does_not_grow_with_history(
    spark, tmp_path, job, inputs, table, total
):
    original_read = KeyedTable.read
    recorded_reads = []

    def spy_read(self, scope=None):
        df = original_read(self, scope)
        if str(tmp_path) in self._log.path:
            recorded_reads.append(df)
        return df

    def reset_reads_and_run_job(*args):
        recorded_reads.clear()
        return job(*args)

    def read_max_total(spark, output_dir):
        return Table(spark, f"{output_dir}/{table}").read().agg(F.max(total))

    inputs = {**inputs, "bot_trades": _hourly_trades}
    batches = {
        name: [make_rows(range(500)), make_rows([500])]
        for name, make_rows in inputs.items()
    }
    run_job = make_incremental_job(reset_reads_and_run_job, read_max_total, **batches)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(KeyedTable, "read", spy_read)
        assert_rows_equal(
            run_job(spark, None, output_dir=str(tmp_path)).toArrow(),
            [(0, 500), (1, 501)],
        )
    assert 0 < sum(df.count() for df in recorded_reads) < 15
