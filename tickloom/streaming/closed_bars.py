"""Aggregate a tick stream into final bars, each emitted once after the watermark delay and never updated.

In contrast, ``stream_hourly_bars`` accepts arbitrarily late ticks and updates its bars.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tickloom.functions.numeric import is_positive
from tickloom.functions.series import MARKET_SERIES
from tickloom.functions.times import period_start, timeframe_ms
from tickloom.operators.prices.ticks import bar_aggregates
from tickloom.operators.scaling.joins import union_all
from tickloom.session import get_job_dir, with_state_store
from tickloom.streaming.event_time import EVENT_SHIFT_MS, Gate, event_time
from tickloom.streaming.markets import BAR_KEY
from tickloom.streaming.runner import DEFAULT_DELIVERIES, append_stage, replay_tables


def get_tick_router(spark: SparkSession, folder: str) -> Gate:
    """Return the router that stores each tick as ``timely``, ``late``, ``repeat`` or ``unusable``."""
    return Gate(spark, folder, "ticks", ["tick_id"])


def _bar_time(timeframe: str) -> Column:
    return period_start(F.col("tick_ms"), timeframe_ms(timeframe)).alias(
        MARKET_SERIES.time
    )


def _aggregate_bars(ticks: DataFrame, timeframe: str, wait_seconds: int) -> DataFrame:
    """Aggregate deduplicated ticks into bars. Streaming state is evicted when the watermark reaches a bar's end."""
    period_ms = timeframe_ms(timeframe)
    window = F.window(
        "at",
        f"{period_ms} milliseconds",
        startTime=f"{EVENT_SHIFT_MS % period_ms} milliseconds",
    )
    return (
        ticks.withColumn("at", event_time(1000 * F.col("tick_ms")))
        .withWatermark("at", f"{wait_seconds} seconds")
        .groupBy(*MARKET_SERIES.keys, _bar_time(timeframe), window)
        .agg(*bar_aggregates())
        .drop("window")
    )


def keep_closed_bars(
    ticks: DataFrame, folder: str, *, timeframe: str = "1h", wait_seconds: int = 3600
) -> list[DataStreamWriter]:
    """Append each bar to ``bars`` once a tick from any market is at least ``wait_seconds`` past the bar's end.

    Ticks must first arrive in ID order, so an ID at or below the high-water mark is a duplicate. State holds
    only the running aggregates of open bars.
    """
    router = get_tick_router(ticks.sparkSession, folder)
    late_cutoff_ms = (
        F.unix_millis(_bar_time(timeframe))
        + timeframe_ms(timeframe)
        + 1000 * wait_seconds
    )
    status = F.when(router.position <= F.col("reached"), "repeat").when(
        F.col("clock") >= late_cutoff_ms, "late"
    )
    return [
        router.keep(
            ticks,
            F.when(is_positive("price"), F.col("tick_ms")),
            status.otherwise("timely"),
        ),
        append_stage(
            _aggregate_bars(router.timely(), timeframe, wait_seconds), folder, "bars"
        ),
    ]


def read_bars_with_late_counts(
    spark: SparkSession, folder: str, timeframe: str = "1h", wait_seconds: int = 3600
) -> DataFrame:
    """Return published and open bars, each with its ``late_count``. Assumes the job has caught up."""
    router = get_tick_router(spark, folder)
    watermark_ms = (router.clock() or 0) - 1000 * wait_seconds
    first_open_ms = watermark_ms - watermark_ms % timeframe_ms(timeframe)
    open_bars = _aggregate_bars(
        router.read("timely").filter(F.col("tick_ms") >= first_open_ms),
        timeframe,
        wait_seconds,
    )
    published = spark.read.schema(open_bars.schema).parquet(f"{folder}/bars")
    late_counts = (
        router.read("late")
        .groupBy(*MARKET_SERIES.keys, _bar_time(timeframe))
        .agg(F.count("*").alias("late_count"))
    )
    return (
        union_all([published, open_bars])
        .join(late_counts, list(BAR_KEY), "full")
        .fillna(0, ["volume", "tick_count", "late_count"])
        .withColumn("is_closed", F.unix_millis(MARKET_SERIES.time) < first_open_ms)
    )


def stream_closed_bars(
    spark: SparkSession,
    data_dir: str,
    *,
    timeframe: str = "1h",
    wait_seconds: int = 3600,
    output_dir: str | None = None,
    deliveries: int = DEFAULT_DELIVERIES,
) -> DataFrame:
    """Emit each final bar once after the watermark delay, and count the ticks that arrived too late.

    Returns one row per market and period with a tick; periods with only late ticks have null prices. Writes
    the closed ``bars``, plus all ``ticks`` by arrival status.
    """
    folder = get_job_dir(spark, "stream_closed_bars", output_dir)
    job = partial(keep_closed_bars, timeframe=timeframe, wait_seconds=wait_seconds)
    replay_tables(job, with_state_store(spark), data_dir, folder, deliveries, "ticks")
    return read_bars_with_late_counts(spark, folder, timeframe, wait_seconds)
