"""Join each streaming stock bar to the prior three days of headlines and emit it once for a sentiment model.

In contrast, ``stream_news_signals`` emits immediately and retracts results that later news invalidates.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tickloom.functions.arrays import bisect_array
from tickloom.functions.times import DAY_MS
from tickloom.operators import news
from tickloom.operators.prices.bars import is_valid_bar
from tickloom.operators.scaling.joins import union_all
from tickloom.session import get_job_dir, with_state_store
from tickloom.sources.batch_folder import BatchFolder
from tickloom.sources.tables import read_table
from tickloom.streaming.event_time import Gate, event_time
from tickloom.streaming.regime_signals import DOWNLOADS
from tickloom.streaming.runner import (
    DEFAULT_DELIVERIES,
    append_stage,
    batch_stage,
    replay,
)

_BAR_KEY = ["symbol", "bar_date"]
# Per-row overhead dominates state cost, so symbols are hashed into buckets (``lane``), one row per bucket and day.
_NUM_BUCKETS = 128
_BUNDLE_KEY = ["day", "lane"]
_BUNDLE_SCHEMA = "day int, lane int, symbols array<string>"


def get_routers(spark: SparkSession, folder: str) -> tuple[Gate, Gate]:
    """Return the routers that store all incoming bars and articles by arrival status."""
    news_router = Gate(spark, folder, "news_articles", ["article_id", "published_at"])
    return Gate(spark, folder, "stock_bars", DOWNLOADS.order), news_router


def _symbol_bucket() -> Column:
    return F.pmod(F.xxhash64("symbol"), F.lit(_NUM_BUCKETS)).cast("int").alias("lane")


def _bundle_bars(bars: DataFrame) -> DataFrame:
    """Collect the distinct ``symbols`` for each ``day`` and hash bucket (``lane``)."""
    symbols = F.collect_set(F.struct("symbol"))["symbol"].alias("symbols")
    return bars.groupBy(F.unix_date("bar_date").alias("day"), _symbol_bucket()).agg(
        symbols
    )


def _write_bundles(
    on_time_bars: DataFrame, bundles: BatchFolder, folder: str
) -> DataStreamWriter:
    """Bundle bars, deduplicating across batches. On-time dates never decrease, so only the latest can recur."""

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        new_bundles = _bundle_bars(batch)
        if batch_id:
            first_day = batch.agg(F.min(F.unix_date("bar_date"))).first()[0]
            prior_bundles = bundles.read().filter(
                (F.col("batch") < batch_id) & (F.col("day") >= F.lit(first_day))
            )
            seen_symbols = prior_bundles.groupBy(*_BUNDLE_KEY).agg(
                F.flatten(F.collect_list("symbols")).alias("known")
            )
            new_symbols = F.array_except(
                "symbols", F.coalesce("known", F.array())
            ).alias("symbols")
            new_bundles = new_bundles.join(seen_symbols, _BUNDLE_KEY, "left").select(
                *_BUNDLE_KEY, new_symbols
            )
        bundles.write(new_bundles, batch_id)

    return batch_stage(on_time_bars, folder, "bar_bundles", process_batch)


def _stream_bundles_with_heartbeat(bundles: BatchFolder) -> DataFrame:
    """Stream the bundles plus an empty heartbeat bundle for the latest day, as in ``Gate.timely_from_newest``."""
    latest_day = bundles.last_batch().agg(F.max("day").alias("day")).dropna()
    heartbeat = latest_day.withColumns(
        {"lane": F.lit(0), "symbols": F.array().cast("array<string>")}
    )
    heartbeat.write.parquet(path := f"{bundles.path}_newest", "append")
    return union_all(
        [
            bundles.stream().select(*heartbeat.columns),
            bundles.spark.readStream.schema(_BUNDLE_SCHEMA).parquet(path),
        ]
    )


def _join_headlines(
    bundles: DataFrame, headlines: DataFrame, wait_seconds: int = 0
) -> DataFrame:
    """Join each bundled bar to the ``article_ids`` from the three days ending at midnight on its date.

    Headlines are pre-aggregated by bucket and window, so a bundle joins to at most one row. Both midnights are
    inclusive. Window bounds are offset by a microsecond because the join would drop a window ending exactly on the
    watermark. A bar's event time is noon, so its own arrival lets the watermark advance past its midnight.
    The time range condition enables state eviction; the day equality avoids scanning a bucket's full state per row.
    """
    window = F.window(
        "published",
        f"{news.HEADLINE_LOOKBACK_DAYS} days 1 microsecond",
        "1 day",
        "1 microsecond",
    )
    headline = F.when(
        F.col("symbol").isNotNull() & F.col("article_id").isNotNull(),
        F.struct("symbol", "article_id"),
    )
    windowed_headlines = (
        headlines.withColumn("published", event_time(F.unix_micros("published_at") + 1))
        .withWatermark("published", f"{wait_seconds} seconds")
        .groupBy(_symbol_bucket(), window)
        .agg(F.sort_array(F.collect_set(headline)).alias("headlines"))
        .select(
            "lane", F.window_time("window"), "headlines.symbol", "headlines.article_id"
        )
        .toDF("news_lane", "until", "subjects", "ids")
    )
    noon = event_time((F.col("day") * 2 + 1) * (500 * DAY_MS))
    watermarked_bundles = bundles.withColumn("noon", noon).withWatermark(
        "noon", "1 second"
    )
    ends_at_midnight = F.expr(
        "until >= noon - INTERVAL 43200 SECONDS AND until <= noon - INTERVAL 43199 SECONDS"
    )
    same_day = F.expr(
        f"unix_millis(noon) div {DAY_MS} = unix_millis(until) div {DAY_MS}"
    )
    joined = watermarked_bundles.join(
        windowed_headlines,
        (F.col("lane") == F.col("news_lane")) & same_day & ends_at_midnight,
        "left",
    )
    bars = joined.select(
        F.date_from_unix_date("day").alias("bar_date"), F.inline(_with_article_ids())
    )
    return bars.select(*_BAR_KEY, "article_ids")


def _with_article_ids() -> Column:
    """Pair each of a bundle's ``symbols`` with its article ``ids`` by binary search on the sorted ``subjects``."""

    def with_matching_ids(symbol: Column) -> Column:
        start = bisect_array(lambda index: F.get("subjects", index) < symbol)
        stop = bisect_array(lambda index: F.get("subjects", index) <= symbol)
        return F.struct(
            symbol.alias("symbol"),
            F.slice("ids", start + 1, stop - start).alias("article_ids"),
        )

    def with_empty_ids(symbol: Column) -> Column:
        return F.struct(
            symbol.alias("symbol"), F.array().cast("array<bigint>").alias("article_ids")
        )

    news_symbols = F.coalesce("subjects", F.array())
    return F.concat(
        F.transform(F.array_intersect("symbols", news_symbols), with_matching_ids),
        F.transform(F.array_except("symbols", news_symbols), with_empty_ids),
    )


def keep_bar_headlines(
    bars: DataFrame, articles: DataFrame, folder: str, *, wait_seconds: int = 3600
) -> list[DataStreamWriter]:
    """Append each on-time bar to ``bar_headlines`` once no more on-time headlines can match it.

    A bar is late if a later-dated bar for any symbol has arrived. A headline is late if one published more than
    ``wait_seconds`` after it has arrived. Articles must first arrive in ID order. The slower stream determines
    the watermark, so the faster stream's rows are buffered in state until it passes and both sides are evicted.
    """
    bar_router, news_router = get_routers(bars.sparkSession, folder)
    max_event_time = F.col("clock")
    day = F.unix_date("bar_date").cast("long")
    published_us = F.unix_micros("published_at")
    is_duplicate = news_router.position < F.col("reached")
    is_late = max_event_time > published_us + 1_000_000 * wait_seconds
    news_status = (
        F.when(is_duplicate, "repeat").when(is_late, "late").otherwise("timely")
    )
    bundles = BatchFolder(bars.sparkSession, f"{folder}/bar_bundles", _BUNDLE_SCHEMA)
    joined = _join_headlines(
        _stream_bundles_with_heartbeat(bundles),
        news_router.timely_from_newest(),
        wait_seconds,
    )
    return [
        bar_router.keep(
            bars,
            F.when(is_valid_bar(), day),
            F.when(max_event_time > day, "late").otherwise("timely"),
        ),
        news_router.keep(articles, F.when(news.is_scored(), published_us), news_status),
        _write_bundles(bar_router.timely(), bundles, folder),
        append_stage(joined, folder, "bar_headlines"),
    ]


def headline_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Return all published, pending and late bars, each with its count of missed headlines."""
    bar_router, news_router = get_routers(spark, folder)
    on_time = bar_router.read("timely").select(*_BAR_KEY)
    schema = "symbol string, bar_date date, article_ids array<bigint>"
    published = spark.read.schema(schema).parquet(f"{folder}/bar_headlines")
    pending = _join_headlines(
        _bundle_bars(on_time.join(published, _BAR_KEY, "left_anti")),
        news_router.read("timely"),
    )
    late = (
        bar_router.read("late")
        .select(*_BAR_KEY)
        .distinct()
        .join(on_time, _BAR_KEY, "left_anti")
    )

    def with_missed_count(
        bars: DataFrame, is_late: bool, *missed_statuses: str
    ) -> DataFrame:
        headline_counts = news.with_headline_sentiment(
            bars, news.scored_headlines(news_router.read(*missed_statuses))
        )
        missed_count = F.col("headline_count").alias("missed_count")
        return headline_counts.select(
            *_BAR_KEY, F.lit(is_late).alias("is_late"), "article_ids", missed_count
        )

    on_time_counts = with_missed_count(union_all([published, pending]), False, "late")
    return union_all(
        [
            on_time_counts,
            with_missed_count(
                late.withColumn("article_ids", F.array()), True, "timely", "late"
            ),
        ]
    )


def stream_bar_headlines(
    spark: SparkSession,
    data_dir: str,
    *,
    wait_seconds: int = 3600,
    output_dir: str | None = None,
    deliveries: int = DEFAULT_DELIVERIES,
) -> DataFrame:
    """Emit each streaming stock bar once with three days of headlines, and count those missed due to late data.

    Returns one row per bar, including bars without news; late bars get no headlines. Writes ``bar_headlines``,
    plus all ``stock_bars`` and ``news_articles`` by arrival status.
    """
    folder = get_job_dir(spark, "stream_bar_headlines", output_dir)
    session = with_state_store(spark)
    arrival_orders = {
        "stock_bars": F.unix_micros("fetched_at"),
        "news_articles": F.col("article_id"),
    }
    sources = {
        name: (read_table(session, data_dir, name), order_col)
        for name, order_col in arrival_orders.items()
    }
    replay(
        partial(keep_bar_headlines, wait_seconds=wait_seconds),
        folder,
        sources,
        deliveries,
    )
    return headline_accounts(spark, folder)
