"""OHLCV bars, exponential moving averages and tail risk computed directly from ticks."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.numeric import is_positive, null_to_zero, relative_change
from tickloom.functions.ratios import TAIL_PROBABILITY
from tickloom.functions.series import MARKET_SERIES, Series
from tickloom.functions.times import period_start
from tickloom.operators.prices.bars import combine_bars
from tickloom.operators.prices.smoothing import (
    MACD_SPANS,
    ema_gap,
    ema_rate,
    macd_histogram,
    with_decayed_sums,
)
from tickloom.operators.scaling.blocks import Blocks
from tickloom.operators.scaling.tasks import partition_bounded, get_task_count

TICKS = Series(MARKET_SERIES.keys, ("tick_ms", "tick_id"))

# After this many ticks a price's weight in the slowest MACD average is below the smallest double.
_EMA_LOOKBACK = 10_000
_NUM_SALTS = 256


def select_valid_ticks(raw_ticks: DataFrame, *columns: str) -> DataFrame:
    """Select the market keys, order columns, price and ``columns`` of ticks with a valid price.

    Duplicates are kept. They are exact copies, so use ``distinct`` where they would affect the result.
    """
    return raw_ticks.filter(is_positive("price")).select(
        *TICKS.keys, *TICKS.order, "price", *columns
    )


def last_prices(raw_ticks: DataFrame) -> DataFrame:
    """Return the latest valid price for each market as ``last_price``."""
    last_price = F.max_by("price", F.struct(*TICKS.order)).alias("last_price")
    return select_valid_ticks(raw_ticks).groupBy(*TICKS.keys).agg(last_price)


def bar_aggregates() -> list[Column]:
    """Return the aggregate expressions that build an OHLCV bar from deduplicated ticks with valid prices."""
    sort_key = F.struct(*TICKS.order)
    return [
        F.min_by("price", sort_key).alias("open_price"),
        F.max("price").alias("high_price"),
        F.min("price").alias("low_price"),
        F.max_by("price", sort_key).alias("close_price"),
        F.sum(F.when(is_positive("amount"), F.col("amount")).otherwise(0.0)).alias(
            "volume"
        ),
        F.count("*").alias("tick_count"),
    ]


def tick_salt() -> Column:
    """Return a salt that splits a skewed period by tick ID range, keeping duplicates in the same partition."""
    return F.pmod(F.shiftright("tick_id", 16), F.lit(_NUM_SALTS))


def aggregate_ticks_to_bars(raw_ticks: DataFrame, period_ms: int) -> DataFrame:
    """Aggregate ticks into one bar per market and non-empty period.

    Ticks are shuffled once, by bar and a salt (``lane``) that splits skewed bars, and then deduplicated.
    Only the partial bars are shuffled again. Ticks are counted first to bound the number of rows per task.
    """
    bar_keys = [*TICKS.keys, "bar_time"]
    total = raw_ticks.count()
    salted_keys = [*bar_keys, "lane"]
    sort_key = F.struct(*TICKS.order)
    partial_bars = (
        select_valid_ticks(raw_ticks, "amount")
        .withColumn("bar_time", period_start(F.col("tick_ms"), period_ms))
        .withColumn("lane", tick_salt())
        .transform(partition_bounded, total, *salted_keys)
        .distinct()
        .groupBy(*salted_keys)
        .agg(
            F.min(sort_key).alias("first"),
            F.max(sort_key).alias("last"),
            *bar_aggregates(),
        )
    )
    return combine_bars(
        partition_bounded(partial_bars, total, *bar_keys),
        F.col("bar_time"),
        "first",
        "last",
    )


def compute_tick_macd(raw_ticks: DataFrame) -> DataFrame:
    """Compute ``ema_12``, ``ema_26`` and ``macd_hist`` for every tick.

    Each block of a long series is smoothed independently, seeded with its first price. EMAs are linear
    in their seed, so adding the decayed difference between the true and local seeds corrects them.
    """
    ticks = select_valid_ticks(raw_ticks)
    total = raw_ticks.count()
    blocks = Blocks.plan(
        ticks, TICKS, total=total, tasks=get_task_count(raw_ticks.sparkSession, total)
    )
    price = F.col("price")
    block_series = blocks.within
    # Duplicates fall into the same block, so deduplication and the windows share one shuffle.
    deduplicated_df = partition_bounded(
        blocks.assign(ticks), total, *block_series.keys
    ).distinct()
    indexed_df = deduplicated_df.withColumns(
        {
            "bar_no": block_series.index(),
            "change": price - block_series.lag("price"),
            "first_price": F.first("price").over(block_series.so_far),
        }
    )
    smoothed_df = with_decayed_sums(
        indexed_df,
        block_series,
        {f"gap_{span}": ema_gap(F.col("change"), span) for span in MACD_SPANS},
    )
    gaps = {span: F.col(f"gap_{span}") for span in MACD_SPANS}
    if blocks.cuts is not None:
        smoothed_df = blocks.hand_over(
            smoothed_df, _compute_block_end_emas(smoothed_df, blocks)
        ).withColumns(
            {
                f"gap_{span}": gap - _ema_seed_correction(span)
                for span, gap in gaps.items()
            }
        )
    return smoothed_df.select(
        "tick_id",
        *TICKS.keys,
        *[(price - gaps[span]).alias(f"ema_{span}") for span in MACD_SPANS[:2]],
        macd_histogram(gaps).alias("macd_hist"),
    )


def _ema_seed_correction(span: int) -> Column:
    seed_delta = F.col(f"closing_{span}") - F.col("first_price")
    return null_to_zero(seed_delta * F.pow(ema_rate(span), F.col("bar_no") + 1))


def _compute_block_end_emas(smoothed_df: DataFrame, blocks: Blocks) -> DataFrame:
    """Compute the corrected EMAs at the end of each block of a split market by folding over block summaries."""
    local_end_emas = {
        span: F.max_by(F.col("price") - F.col(f"gap_{span}"), "bar_no")
        for span in MACD_SPANS
    }
    summary = F.struct(
        F.count("*").alias("size"),
        F.max("first_price").alias("first_price"),
        *[ema.alias(f"end_{span}") for span, ema in local_end_emas.items()],
    )
    lookback_window = (
        Window.partitionBy(*TICKS.keys).orderBy("ticks").rangeBetween(-_EMA_LOOKBACK, 0)
    )

    def compute_closing_ema(span: int) -> Column:
        def merge_block(acc: Column, block: Column) -> Column:
            weight = F.pow(ema_rate(span), block["size"])
            return block[f"end_{span}"] + weight * (acc - block["first_price"])

        return F.aggregate("recent", F.col("recent")[0]["first_price"], merge_block)

    return (
        smoothed_df.filter(blocks.is_cut)
        .groupBy(*blocks.within.keys)
        .agg(summary.alias("summary"))
        .withColumn("ticks", F.sum("summary.size").over(blocks.across.so_far))
        .withColumn("recent", F.collect_list("summary").over(lookback_window))
        .select(
            *blocks.within.keys,
            *[
                compute_closing_ema(span).alias(f"closing_{span}")
                for span in MACD_SPANS
            ],
        )
    )


def compute_tick_tail_risk(raw_ticks: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Compute approximate value at risk of tick-to-tick returns and the exact shortfall at that threshold.

    The threshold comes from a mergeable sketch with a relative rank error of at most 1 / ``accuracy`` per market.
    """
    ticks = select_valid_ticks(raw_ticks)
    blocks = Blocks.plan(ticks, TICKS, total=raw_ticks.count())
    returns = (
        blocks.with_previous(ticks.distinct(), "price")
        .select(
            *blocks.within.keys, relative_change("price", "previous.price").alias("ret")
        )
        .filter(F.col("ret").isNotNull())
    )
    thresholds = returns.groupBy(*TICKS.keys).agg(
        F.count("*").alias("return_count"),
        F.percentile_approx("ret", TAIL_PROBABILITY, accuracy).alias("var_95"),
        F.sequence(F.lit(0), F.max("block")).alias("block"),
    )
    # Cap at the maximum: floating-point error can push the mean of identical returns above their value.
    shortfall = F.least(F.avg("ret"), F.max("ret"))
    return (
        returns.join(
            thresholds.withColumn("block", F.explode("block")), list(blocks.within.keys)
        )
        .filter(F.col("ret") <= F.col("var_95"))
        .groupBy(*TICKS.keys, "return_count", "var_95")
        .agg(F.count("*").alias("tail_count"), shortfall.alias("shortfall"))
    )
