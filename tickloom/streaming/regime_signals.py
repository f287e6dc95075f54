"""Append-only regime signals for live monitoring: each new daily bar updates its stock's indicators once.

Duplicates, corrections and late bars are treated as stale and do not affect the indicators. Use
``stream_indicators`` to recompute from them instead.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import (
    DataStreamWriter,
    StatefulProcessor,
    StatefulProcessorHandle,
)
from pyspark.sql.streaming.stateful_processor import TimerValues

from tickloom.functions.numeric import null_to_false
from tickloom.functions.series import Series
from tickloom.operators.prices import running
from tickloom.operators.prices.bars import is_valid_bar
from tickloom.operators.prices.indicators import WARM_UP_BARS
from tickloom.operators.prices.regimes import with_regime_signals
from tickloom.operators.scaling.blocks import Blocks
from tickloom.operators.scaling.joins import union_all
from tickloom.session import get_job_dir, with_state_store
from tickloom.sources.batch_folder import BatchFolder
from tickloom.sources.tables import SCHEMAS, read_table
from tickloom.streaming.runner import (
    DEFAULT_DELIVERIES,
    append_stage,
    batch_stage,
    replay,
)

DOWNLOADS = Series(("symbol",), ("fetched_at", "bar_date", "row_id"))

_INPUT_COLUMNS = ("high_price", "low_price", "close_price", "volume")
_FEATURE_COLUMNS = (
    "close_price",
    "volatility",
    "rsi",
    "macd",
    "atr",
    "adx",
    "obv",
    "mfi",
    "squeeze_rank",
)
_FEATURE_SCHEMA = f"row_id long, {', '.join(f'{name} double' for name in _FEATURE_COLUMNS)}, regime int"
_SIGNAL_SCHEMA = f"symbol string, bar_date date, {_FEATURE_SCHEMA}, strict_signal int, stale_count long, fate string"


class IndicatorProcessor(StatefulProcessor):
    """Track each stock's ``running.Memory``, latest bar date and stale row count."""

    OUTPUT = f"symbol string, day int, {_FEATURE_SCHEMA}, bar_no long, stale_count long"

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._stock = handle.getValueState(
            "stock", f"last_day long, stale long, {running.STATE_SCHEMA}"
        )

    def handleInputRows(
        self, key: tuple, rows: Iterator[pd.DataFrame], timerValues: TimerValues
    ) -> Iterator[pd.DataFrame]:
        bars = pd.concat(rows).sort_values(
            ["fetched", "day", "row_id"], ignore_index=True
        )
        last_day, stale_count, *state_values = self._stock.get() or (
            np.iinfo(np.int64).min,
            0,
        )
        running_max_day = np.maximum.accumulate(np.append(last_day, bars["day"]))
        is_new = bars["day"].to_numpy() > running_max_day[:-1]
        state = running.Memory(*state_values)
        running_stale_count = np.cumsum(
            np.append(stale_count, bars["followers"] + ~is_new)
        )
        features, state = running.update_indicators(
            state, *bars.loc[is_new, _INPUT_COLUMNS].to_numpy(float).T
        )
        self._stock.update(
            (running_max_day[-1].item(), running_stale_count[-1].item(), *state)
        )
        output = bars[["symbol", "day", "row_id", "close_price"]].assign(
            stale_count=running_stale_count[:-1]
        )
        yield output.join(pd.DataFrame(features, index=bars.index[is_new]))


def _download_folder(spark: SparkSession, folder: str) -> BatchFolder:
    return BatchFolder(
        spark,
        f"{folder}/stock_bars",
        f"{SCHEMAS['stock_bars']}, followers long, fate string",
    )


def _classify_rows(batch_df: DataFrame) -> DataFrame:
    """Label each row as ``unsound`` (invalid), ``stale`` within its own batch, or ``fresh``.

    At most one row per stock and date is fresh, however often the stock was delivered. Its ``followers``
    column counts the stale rows between it and the next fresh row.
    """
    valid_bars = batch_df.where(is_valid_bar())
    with_max_date = Blocks.plan(valid_bars, DOWNLOADS).with_earlier_maximum(
        valid_bars, "reached", F.col("bar_date")
    )
    is_stale = null_to_false(F.col("bar_date") <= F.col("reached"))
    fresh_bars = with_max_date.groupBy("symbol", F.greatest("bar_date", "reached")).agg(
        F.max(F.when(~is_stale, F.struct(*batch_df.columns))).alias("row"),
        F.count_if(is_stale).alias("followers"),
    )
    bars_by_status = {
        "fresh": fresh_bars.select("row.*", "followers"),
        "stale": with_max_date.where(is_stale).drop("reached"),
        "unsound": batch_df.where(~null_to_false(is_valid_bar())),
    }
    return union_all(
        df.withColumn("fate", F.lit(status)) for status, df in bars_by_status.items()
    )


def keep_regime_signals(bars: DataFrame, folder: str) -> list[DataStreamWriter]:
    """Append indicators and a signal for each bar dated after all previously received bars of its stock."""
    downloads = _download_folder(bars.sparkSession, folder)
    time_columns = F.unix_micros("fetched_at").alias("fetched"), F.unix_date(
        "bar_date"
    ).alias("day")
    bar_no = F.col("bar_no")
    signals = (
        downloads.stream("fate=fresh")
        .select("symbol", *time_columns, "row_id", *_INPUT_COLUMNS, "followers")
        .groupBy("symbol")
        .transformWithStateInPandas(
            IndicatorProcessor(), IndicatorProcessor.OUTPUT, "append", "none"
        )
        .transform(with_regime_signals)
        .withColumn("bar_date", F.date_from_unix_date("day"))
        .withColumn(
            "fate",
            F.when(bar_no >= WARM_UP_BARS, "signal")
            .when(bar_no >= 0, "warm_up")
            .otherwise("stale"),
        )
        .drop("day")
    )
    return [
        batch_stage(
            bars,
            folder,
            "stock_bars",
            lambda df, batch_id: downloads.write(_classify_rows(df), batch_id, "fate"),
        ),
        append_stage(signals, folder, "signals").partitionBy("fate"),
    ]


def _read_processed_rows(spark: SparkSession, folder: str, status: str) -> DataFrame:
    return (
        spark.read.schema(_SIGNAL_SCHEMA)
        .parquet(f"{folder}/signals")
        .where(F.col("fate") == status)
        .drop("fate")
    )


def read_published_signals(spark: SparkSession, folder: str) -> DataFrame:
    """Return the signals published so far: one per new bar after its stock's warm-up."""
    return _read_processed_rows(spark, folder, "signal")


def read_quarantined_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the input rows labeled ``unsound`` or ``stale``, with their ``fate`` and ``batch`` columns."""
    bars = _download_folder(spark, folder).read().drop("followers")
    stale_rows = _read_processed_rows(spark, folder, "stale")
    reclassified = (
        bars.where("fate = 'fresh'")
        .join(stale_rows, "row_id", "left_semi")
        .withColumn("fate", F.lit("stale"))
    )
    return union_all([bars.where("fate != 'fresh'"), reclassified])


def stream_regime_signals(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    deliveries: int = DEFAULT_DELIVERIES,
) -> DataFrame:
    """Update each stock's indicators with every new daily bar and publish its regime signal once.

    Returns one row per new bar after the warm-up, with the number of preceding stale rows for its stock.
    Writes ``signals`` and all ``stock_bars``, partitioned by ``fate``. State size is about 2 kB per stock.
    """
    folder = get_job_dir(spark, "stream_regime_signals", output_dir)
    bars = read_table(with_state_store(spark), data_dir, "stock_bars"), F.unix_micros(
        "fetched_at"
    )
    replay(keep_regime_signals, folder, {"stock_bars": bars}, deliveries)
    return read_published_signals(spark, folder)
