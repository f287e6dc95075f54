"""Jobs that download, correct and query bar history in bucketed catalog tables.

The output directory of these jobs can be used as the ``data_dir`` of any job that reads bars.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tickloom.functions.arrays import bisect_array
from tickloom.functions.numeric import null_to_false
from tickloom.functions.series import MARKET_SERIES, STOCK_SERIES
from tickloom.functions.times import timestamp_literal
from tickloom.operators.backtesting.strategies import with_rule_signals
from tickloom.operators.prices import indicators
from tickloom.operators.prices.bars import PRICE_COLUMNS, clean_candles, with_returns
from tickloom.operators.scaling.joins import latest_per_key, semi_join
from tickloom.plans.ingest import HISTORY_START
from tickloom.plans.inputs import InputTables
from tickloom.session import get_job_dir, materialize
from tickloom.sources.bar_table import LATEST_LOAD_NO, BarTable, VersionedBarTable
from tickloom.sources.exchange import (
    PAGE_SIZE,
    ArchiveExchange,
    Exchange,
    poll_exchange,
    read_exchange,
)
from tickloom.sources.store import Table
from tickloom.streaming.runner import (
    DEFAULT_DELIVERIES,
    batch_stage,
    run_available_now,
    replay_tables,
)

# Pages fetched per market between cursor checkpoints; this bounds the work lost to an interruption.
PAGES_PER_BATCH = 16

_SIGNAL_COLUMNS = ("ma_signal", "trend_signal", "rsi_signal")


def _init_cursors(markets: DataFrame, start: datetime) -> DataFrame:
    cursor_columns = {
        "page": F.lit(0),
        "cursor_ms": F.unix_millis(timestamp_literal(start)),
    }
    return markets.select(*MARKET_SERIES.keys).distinct().withColumns(cursor_columns)


def _with_bar_time(bars: DataFrame) -> DataFrame:
    return bars.withColumn(MARKET_SERIES.time, F.timestamp_millis("open_ms"))


def download_history(
    exchange: Exchange,
    markets: DataFrame,
    folder: str,
    *,
    start: datetime = HISTORY_START,
    end: datetime | None = None,
    page_size: int = PAGE_SIZE,
    pages_per_wave: int = PAGES_PER_BATCH,
    table: str | None = None,
) -> DataFrame:
    """Download paginated history for ``markets`` into the ``BarTable`` in ``folder`` and summarise each page.

    Bars are written before their cursors are checkpointed, and appends are idempotent, so rerunning with the same
    ``folder`` resumes an interrupted download or fetches new bars. Returns one row per market and page, including
    the final empty page, with statistics computed from the stored bars.
    """
    if pages_per_wave < 1:
        raise ValueError("a wave must fetch at least one page")
    spark = markets.sparkSession
    keys = list(MARKET_SERIES.keys)
    bar_table = BarTable(spark, folder, MARKET_SERIES, table)
    cursor_table = Table(spark, f"{folder}/cursors")
    initial_cursors = materialize(_init_cursors(markets, start))
    cursor_table.append_new(initial_cursors, keys)
    pending_cursors = latest_per_key(
        semi_join(cursor_table.read(), initial_cursors.select(keys)), keys, "page"
    )
    while not pending_cursors.isEmpty():
        batch = read_exchange(exchange, pending_cursors, page_size, pages_per_wave)
        batch = materialize(
            batch.filter(F.col("open_ms") <= F.unix_millis(timestamp_literal(end)))
            if end
            else batch
        )
        bar_table.append(_with_bar_time(batch))
        next_cursors = batch.groupBy(*keys, (F.col("page") + 1).alias("page")).agg(
            (F.max("open_ms") + 1).alias("cursor_ms")
        )
        max_cursor_aggs = [F.max(name).alias(name) for name in ("page", "cursor_ms")]
        latest_cursors = (
            cursor_table.append(next_cursors)
            .groupBy(keys)
            .agg(*max_cursor_aggs, F.count("*").alias("fetched"))
        )
        pending_cursors = latest_cursors.filter(F.col("fetched") == pages_per_wave)
    return _summarize_pages(
        semi_join(cursor_table.read(), initial_cursors.select(keys)), bar_table.read()
    )


def _summarize_pages(cursors: DataFrame, bars: DataFrame) -> DataFrame:
    """Aggregate bars by page, assigning each bar to the latest cursor at or before its timestamp."""
    page_starts = cursors.groupBy(*MARKET_SERIES.keys).agg(
        F.sort_array(F.collect_list("cursor_ms")).alias("starts")
    )
    page = (
        bisect_array(
            lambda index: F.get("starts", index) <= F.unix_millis(MARKET_SERIES.time)
        )
        - 1
    )
    page_stats = (
        bars.join(page_starts, list(MARKET_SERIES.keys))
        .groupBy(*MARKET_SERIES.keys, page.alias("page"))
        .agg(
            F.count("*").alias("bar_count"),
            F.min(MARKET_SERIES.time).alias("first_time"),
            F.max(MARKET_SERIES.time).alias("last_time"),
            F.max_by("close_price", MARKET_SERIES.time).alias("last_close"),
            F.sum("volume").alias("total_volume"),
        )
    )
    return cursors.join(page_stats, [*MARKET_SERIES.keys, "page"], "left").fillna(
        0, ["bar_count", "total_volume"]
    )


def write_polled_bars(
    exchange: Exchange,
    markets: DataFrame,
    folder: str,
    *,
    start: datetime = HISTORY_START,
    page_size: int = PAGE_SIZE,
    table: str | None = None,
) -> DataStreamWriter:
    """Return a stream writer that appends newly finalised bars to the ``BarTable`` in ``folder`` on each trigger."""
    bar_table = BarTable(markets.sparkSession, folder, MARKET_SERIES, table)
    bar_stream = _with_bar_time(
        poll_exchange(exchange, _init_cursors(markets, start), page_size)
    )
    return batch_stage(
        bar_stream, folder, "polled_bars", lambda batch, _: bar_table.append(batch)
    )


def download_archive(
    spark: SparkSession,
    archive_path: str,
    data_dir: str,
    *,
    start: datetime = HISTORY_START,
    end: datetime | None = None,
    page_size: int = PAGE_SIZE,
    table: str | None = None,
) -> DataFrame:
    """Download every market in an exchange archive into the bucketed bar table in ``data_dir``."""
    markets = spark.read.schema("venue string, symbol string").parquet(archive_path)
    options = {"start": start, "end": end, "page_size": page_size, "table": table}
    return download_history(ArchiveExchange(archive_path), markets, data_dir, **options)


def poll_archive(
    spark: SparkSession,
    archive_path: str,
    data_dir: str,
    *,
    start: datetime = HISTORY_START,
    polls: int = DEFAULT_DELIVERIES,
    page_size: int = PAGE_SIZE,
    table: str | None = None,
) -> DataFrame:
    """Replay an archive as a live exchange and poll its markets into the bar table in ``data_dir``.

    The stream restarts at ``polls`` evenly spaced timestamps. Each run resumes from the checkpointed offset and
    fetches only newly finalised bars. Returns one row per stored bar from ``start`` onwards.
    """
    if polls < 1:
        raise ValueError("a replay needs at least one poll")
    archived_bars = spark.read.schema(
        "venue string, symbol string, open_ms long"
    ).parquet(archive_path)
    time_range_aggs = F.min("open_ms").alias("first_ms"), F.max("open_ms").alias(
        "last_ms"
    )
    bars_in_range = archived_bars.filter(
        F.col("open_ms") >= F.unix_millis(timestamp_literal(start))
    )
    markets = materialize(
        bars_in_range.groupBy(*MARKET_SERIES.keys).agg(*time_range_aggs)
    )
    first_ms, last_ms = (
        time_ms or 0
        for time_ms in markets.agg(F.min("first_ms"), F.max("last_ms")).first()
    )
    for poll in range(1, polls + 1):
        exchange = ArchiveExchange(
            archive_path, first_ms + (last_ms + 1 - first_ms) * poll // polls
        )
        writer = write_polled_bars(
            exchange, markets, data_dir, start=start, page_size=page_size, table=table
        )
        run_available_now(spark, writer, data_dir)
    return BarTable(spark, data_dir, MARKET_SERIES, table).read()


def bucketed_indicators(
    spark: SparkSession,
    data_dir: str,
    *,
    start: datetime | None = None,
    end: datetime | None = None,
    table: str | None = None,
    buckets: int | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Write clean stock bars to a bucketed table, then compute Bollinger Bands and volume flow without a shuffle.

    Returns one row per bar from ``start`` to ``end`` (all bars by default); indicators warm up within that range.
    Writes ``daily_bars``; later runs append only new bars.
    """
    bar_table = BarTable(
        spark,
        get_job_dir(spark, "bucketed_indicators", output_dir),
        STOCK_SERIES,
        table,
        buckets,
    )
    bar_table.append(InputTables(spark, data_dir).stock_bars())
    returns = with_returns(bar_table.read(start, end), STOCK_SERIES)
    return indicators.with_indicators(
        returns, indicators.bollinger_bands(), indicators.volume_flow()
    ).select(
        "symbol",
        "bar_date",
        "middle_band",
        "upper_band",
        "lower_band",
        "squeeze",
        "obv",
        "mfi",
    )


def keep_candle_versions(
    candles: DataFrame, folder: str, *, table: str | None = None
) -> DataStreamWriter:
    """Clean and load each micro-batch into the ``VersionedBarTable`` in ``folder``, using its ID as the load number."""
    versioned_table = VersionedBarTable(
        candles.sparkSession, folder, MARKET_SERIES, table
    )

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        versioned_table.load(clean_candles(batch), batch_id)

    return batch_stage(candles, folder, "candle_versions", load_batch)


def signal_restatements(versioned_table: VersionedBarTable, load_no: int) -> DataFrame:
    """Compare each bar's latest close and rule signals with their ``earlier_*`` values as of load ``load_no``.

    ``change`` is ``unchanged``, ``corrected``, ``late`` (backfills a gap) or ``new``. ``restated`` flags bars whose
    signals differ between the snapshots. A corrected or late bar can also restate subsequent bars.
    """
    bar_keys = [*MARKET_SERIES.keys, MARKET_SERIES.time]
    bar_time = F.col(MARKET_SERIES.time)
    bar_state = F.struct(
        F.struct(*PRICE_COLUMNS, "volume").alias("bar"),
        F.struct(*_SIGNAL_COLUMNS).alias("signals"),
    )
    snapshot_loads = {"latest": LATEST_LOAD_NO, "earlier": load_no}
    series = MARKET_SERIES.per("as_of")
    signals = with_rule_signals(
        with_returns(versioned_table.snapshots(*snapshot_loads.values()), series),
        series,
    )
    snapshot_aggs = (
        F.max(F.when(F.col("as_of") == as_of, bar_state)).alias(name)
        for name, as_of in snapshot_loads.items()
    )
    latest, earlier = map(F.col, snapshot_loads)
    earlier_max_time = F.max(F.when(earlier.isNotNull(), bar_time)).over(
        MARKET_SERIES.whole
    )
    change_type = (
        F.when(earlier.bar == latest.bar, "unchanged")
        .when(earlier.isNotNull(), "corrected")
        .when(bar_time < earlier_max_time, "late")
        .otherwise("new")
    )
    return (
        signals.groupBy(bar_keys)
        .agg(*snapshot_aggs)
        .select(
            *bar_keys,
            change_type.alias("change"),
            "latest.bar.close_price",
            "latest.signals.*",
            earlier.bar.close_price.alias("earlier_close"),
            *(
                earlier.signals[name].alias(f"earlier_{name}")
                for name in _SIGNAL_COLUMNS
            ),
            null_to_false(earlier.signals != latest.signals).alias("restated"),
        )
    )


def restated_signals(
    spark: SparkSession,
    data_dir: str,
    *,
    since_load: int | None = None,
    output_dir: str | None = None,
    deliveries: int = DEFAULT_DELIVERIES,
) -> DataFrame:
    """Find signals restated by corrected or late-arriving candles after they could have been traded on.

    Replays candles into the bucketed table ``market_bars_versions`` as loads numbered from 0. Returns one row per bar
    with its current signals and those as of load ``since_load``, which defaults to the second-to-last load.
    """
    job_dir = get_job_dir(spark, "restated_signals", output_dir)
    replay_tables(keep_candle_versions, spark, data_dir, job_dir, deliveries, "candles")
    load_no = deliveries - 2 if since_load is None else since_load
    return signal_restatements(
        VersionedBarTable(spark, job_dir, MARKET_SERIES), load_no
    )
