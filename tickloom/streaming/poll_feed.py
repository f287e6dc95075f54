"""Deduplicate overlapping exchange polls into a feed with one row per bar version."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tickloom.functions.numeric import null_to_false, null_to_zero
from tickloom.functions.series import MARKET_SERIES
from tickloom.functions.times import HOUR_MS
from tickloom.operators.prices.bars import PRICE_COLUMNS, is_valid_bar
from tickloom.operators.scaling.joins import union_all
from tickloom.session import get_job_dir, with_state_store
from tickloom.sources.batch_folder import BatchFolder
from tickloom.sources.tables import SCHEMAS, read_table
from tickloom.streaming.event_time import event_time
from tickloom.streaming.runner import DEFAULT_DELIVERIES, batch_stage, replay

# Number of hourly bars requested per poll.
POLL_HOURS = 50
_BAR_KEY = (*MARKET_SERIES.keys, "open_ms")


class PollFeed:
    """Accepted rows (``passed``), quarantined rows (``set_aside``) and duplicates per batch and bar (``repeats``)."""

    def __init__(self, spark: SparkSession, folder: str):
        row_schema = f"{SCHEMAS['candles']}, fate string"
        count_schema = "venue string, symbol string, open_ms long, repeats long"
        self.passed = BatchFolder(spark, f"{folder}/feed", row_schema)
        self.set_aside = BatchFolder(spark, f"{folder}/set_aside", row_schema)
        self.repeats = BatchFolder(spark, f"{folder}/repeats", count_schema)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch in which every ``passed`` row also appears as a ``timely`` row."""
        status = F.col("fate")
        duplicate_count = (
            F.count_if(status == "timely") - F.count_if(status == "passed")
        ).alias("repeats")
        self.passed.write(batch_df.filter(status == "passed"), batch_id)
        self.set_aside.write(batch_df.filter(status.isin("unsound", "late")), batch_id)
        self.repeats.write(
            batch_df.groupBy(*_BAR_KEY).agg(duplicate_count).filter("repeats > 0"),
            batch_id,
        )

    def fates(self) -> DataFrame:
        """Return each bar's row counts by status and the closing prices of its accepted rows."""
        status = F.col("fate")
        df = union_all(
            sink.read() for sink in (self.passed, self.set_aside, self.repeats)
        )
        return df.groupBy(
            *MARKET_SERIES.keys, F.timestamp_millis("open_ms").alias(MARKET_SERIES.time)
        ).agg(
            F.count_if(status == "unsound").alias("unsound_count"),
            F.count_if(status == "late").alias("late_count"),
            null_to_zero(F.sum("repeats")).alias("repeat_count"),
            F.count_if(status == "passed").alias("passed_count"),
            F.sort_array(
                F.collect_list(F.when(status == "passed", F.col("close_price")))
            ).alias("passed_closes"),
        )


def keep_poll_feed(
    candles: DataFrame, folder: str, *, poll_hours: int = POLL_HOURS
) -> DataStreamWriter:
    """Write the first valid row of each bar version to the ``PollFeed``. Polls must arrive in order.

    A row fetched more than ``poll_hours`` after its bar opened is late. Deduplication state expires by bar
    time, but a query has a single watermark, the minimum across its branches. The unfiltered branch holds it
    ``poll_hours`` behind the latest poll, so a bar's state is evicted just when any further row for it would
    be late, and a bar with an outlier timestamp cannot evict the state of other bars.
    """
    open_us = 1000 * F.col("open_ms")
    fetched_us = F.unix_micros("fetched_at")
    status = F.when(~null_to_false(is_valid_bar()), "unsound").when(
        fetched_us - open_us > 1000 * HOUR_MS * poll_hours, "late"
    )
    classified = candles.withColumn("fate", status.otherwise("timely"))
    all_rows = classified.withColumn("at", event_time(fetched_us)).withWatermark(
        "at", f"{poll_hours} hours 1 second"
    )
    deduplicated = (
        classified.filter("fate = 'timely'")
        .withColumns(
            {
                "at": event_time(open_us),
                "unsigned_volume": F.abs("volume"),
                "fate": F.lit("passed"),
            }
        )
        .withWatermark("at", "0 seconds")
        .dropDuplicatesWithinWatermark([*_BAR_KEY, *PRICE_COLUMNS, "unsigned_volume"])
    )
    combined = union_all(
        df.select(*classified.columns) for df in (all_rows, deduplicated)
    )
    return batch_stage(
        combined, folder, "feed", PollFeed(candles.sparkSession, folder).store
    )


def stream_poll_dedup(
    spark: SparkSession,
    data_dir: str,
    *,
    poll_hours: int = POLL_HOURS,
    output_dir: str | None = None,
    deliveries: int = DEFAULT_DELIVERIES,
) -> DataFrame:
    """Deduplicate overlapping polls into a feed and account for every excluded row.

    A finalized or corrected bar is emitted again unless it reverts to earlier values. Returns one row per market
    and bar with row counts by status. Writes the ``feed``, quarantined rows to ``set_aside`` and each batch's
    duplicate counts to ``repeats``.
    """
    folder = get_job_dir(spark, "stream_poll_dedup", output_dir)
    polls = read_table(with_state_store(spark), data_dir, "candles"), F.unix_micros(
        "fetched_at"
    )
    replay(
        partial(keep_poll_feed, poll_hours=poll_hours),
        folder,
        {"candles": polls},
        deliveries,
    )
    return PollFeed(spark, folder).fates()
