"""Tests for the versioned bar table: its contents after each load and the signal restatements from corrections."""

from datetime import date

from tests.compare import to_tuples
from tests.jobs import of
from tests.plain.data import EPOCH
from tickloom.functions.series import MARKET_SERIES, STOCK_SERIES
from tickloom.functions.times import HOUR_MS
from tickloom.operators.prices.bars import clean_stock_bars
from tickloom.plans import bar_history
from tickloom.sources.bar_table import VersionedBarTable
from tickloom.sources.tables import SCHEMAS


def test_table_can_be_read_as_of_any_load(spark, tmp_path):
    def load(load_number, *records):
        rows = [
            (row_id, "A", date(2023, month, 2), *[close] * 4, 1, EPOCH)
            for row_id, month, close in records
        ]
        table.load(
            clean_stock_bars(spark.createDataFrame(rows, SCHEMAS["stock_bars"])),
            load_number,
        )

    def read_closes(**options):
        return {
            bar.bar_date.month: bar.close_price
            for bar in table.read(**options).collect()
        }

    table = VersionedBarTable(spark, str(tmp_path), STOCK_SERIES, buckets=2)
    load(0, (1, 1, 10.0), (2, 1, 11.0), (8, 3, 30.0))
    # Simulate a partial load, then retry it in full: a correction, a late bar, a stale row and an invalid row.
    load(1, (9, 1, 12.0))
    load(1, (9, 1, 12.0), (10, 2, 20.0), (5, 3, 29.0), (11, 3, -1.0))
    assert spark.table(table.name).count() == 5
    assert read_closes(as_of=-1) == {}
    assert read_closes(as_of=0) == {1: 11.0, 3: 30.0}
    assert read_closes() == {1: 12.0, 2: 20.0, 3: 30.0}
    assert read_closes(start=date(2023, 2, 1), as_of=0) == {3: 30.0}


def get_restatements_since_first_load(spark, output_dir):
    return bar_history.signal_restatements(
        VersionedBarTable(spark, output_dir, MARKET_SERIES), 0
    )


def make_candle(row_id, hour, close):
    return row_id, "v", "s", hour * HOUR_MS, *[float(close)] * 4, 1.0, EPOCH


RISING_CANDLES = [
    make_candle(hour, hour, 100 + hour) for hour in range(41) if hour != 37
]
REVISED_CANDLES = [
    make_candle(50, 18, 50),
    make_candle(51, 37, 137),
    make_candle(52, 40, 140),
    make_candle(53, 41, 141),
]
