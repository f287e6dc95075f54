"""Find the first tick after each trade that hits its stop-loss or take-profit.

Joining trades to all later ticks would be quadratic in a busy market. Instead, ticks and trades are
partitioned into shared blocks, and a task scans each block in bounded chunks, taking logarithmic time per
trade and chunk. At most two blocks are searched per trade: its own, and the first later block whose price
range hits a limit. That block is found by running the same search over the per-block min and max prices.
Ticks are shuffled once and never replicated.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.numeric import finite_or_null, null_to_zero
from tickloom.functions.orders import lookup_by_side
from tickloom.functions.series import MARKET_SERIES, Series
from tickloom.operators.prices.ticks import select_valid_ticks
from tickloom.operators.scaling.blocks import Blocks, get_min_block_rows
from tickloom.operators.scaling.joins import salt_hot_keys, union_all
from tickloom.session import run_concurrently, materialize

# Default stop-loss for trades without one, as a multiple of the trade price.
DEFAULT_STOP_FACTORS = {"buy": 0.99, "sell": 1.01}
REWARD_TO_RISK = 2

# A row is a ``low`` to ``high`` price range, or a query (``is_watch``) for the first later range to hit either bound.
_TIMELINE = Series(MARKET_SERIES.keys, ("at", "is_watch", "id"))
# By default, a task indexes about 500,000 rows at a time, regardless of table size.
_CHUNK_STRETCH = 10
_MAX_BROADCAST_MARKETS = 1_000_000


def find_first_breach(
    lows: np.ndarray,
    highs: np.ndarray,
    starts: np.ndarray,
    lower_bounds: np.ndarray,
    upper_bounds: np.ndarray,
) -> np.ndarray:
    """Return, for each query, the first index at or after its start where the range hits either bound.

    Return ``len(lows)`` if there is none. The search ascends, then descends a min/max segment tree.
    """
    padding = (1 << len(lows).bit_length()) - len(lows)
    levels = [
        (
            np.append(lows, np.full(padding, -np.inf)),
            np.append(highs, np.full(padding, np.inf)),
        )
    ]
    while len(levels[-1][0]) > 1:
        low, high = levels[-1]
        levels.append(
            (np.minimum(low[::2], low[1::2]), np.maximum(high[::2], high[1::2]))
        )

    position = starts.copy()

    def skip_unbreached(level: int, eligible: np.ndarray) -> None:
        (low, high), segment = levels[level], position >> level
        position[
            eligible & (low[segment] > lower_bounds) & (high[segment] < upper_bounds)
        ] += (1 << level)

    for level in range(len(levels)):
        skip_unbreached(level, position % (2 << level) == 1 << level)
    for level in reversed(range(len(levels))):
        skip_unbreached(level, position % (1 << level) == 0)
    return position


def _chunk_batches(
    batches: Iterable[pa.RecordBatch], chunk_rows: int
) -> Iterator[list[pa.RecordBatch]]:
    chunk = []
    for batch in batches:
        chunk.append(batch)
        if sum(map(len, chunk)) >= chunk_rows:
            yield chunk
            chunk = []
    if chunk:
        yield chunk


def _scan_for_breaches(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str], chunk_rows: int
) -> Iterator[pa.RecordBatch]:
    """Find each query's first breach in sorted rows. Unresolved queries carry over to the next chunk."""
    pending = []
    for chunk in _chunk_batches(batches, chunk_rows):
        rows = pa.concat_batches([*pending, *chunk])
        key_changes = np.any(
            [pc.not_equal(rows[name][1:], rows[name][:-1]) for name in keys], axis=0
        )
        group = np.append(0, key_changes.cumsum())
        is_query = np.array(rows["is_watch"])
        queries = np.flatnonzero(is_query)
        ranges = np.flatnonzero(~is_query)
        low = rows["low"].to_numpy()
        high = rows["high"].to_numpy()
        index = find_first_breach(
            low[ranges],
            high[ranges],
            np.searchsorted(ranges, queries),
            low[queries],
            high[queries],
        )
        found = np.append(group[ranges], -1)[index] == group[queries]
        hits = rows.take(ranges[index[found]])
        yield rows.take(queries[found]).append_column(
            "hit_at", hits["at"]
        ).append_column("hit_low", hits["low"])
        pending = [rows.take(queries[~found & (group[queries] == group[-1])])]


def _find_breaches(
    queries: DataFrame, ranges: DataFrame, keys: Sequence[str], trade_count: int
) -> DataFrame:
    """Return queries breached by a later range with the same key, with that range's ``hit_at`` and ``hit_low``.

    Each trade appears at most once per key, so hot keys can only occur if ``trade_count`` exceeds the chunk size.
    """
    chunk_rows = _CHUNK_STRETCH * get_min_block_rows(queries.sparkSession)
    salted_keys = [*keys, "lane"]
    if trade_count > chunk_rows:
        combined = union_all(
            salt_hot_keys(materialize(queries), ranges, keys, chunk_rows)
        )
    else:
        combined = union_all([queries, ranges]).withColumn("lane", F.lit(0))
    schema = f"{combined.schema.toNullable().toDDL()}, hit_at bigint, hit_low double"
    sorted_df = combined.repartition(*salted_keys).sortWithinPartitions(
        *salted_keys, *_TIMELINE.order
    )
    return sorted_df.mapInArrow(
        lambda batches: _scan_for_breaches(batches, salted_keys, chunk_rows), schema
    )


def _advance_to_breach_block(
    queries: DataFrame, ticks: DataFrame, trade_count: int
) -> DataFrame:
    """Move each query to the start of the first later block that hits one of its bounds."""
    min_max = F.min("low").alias("low"), F.max("high").alias("high")
    ranges = ticks.groupBy(*MARKET_SERIES.keys, "block", "is_watch").agg(*min_max)
    by_block = (
        df.withColumn("at", F.col("block").cast("long")) for df in (queries, ranges)
    )
    breaches = _find_breaches(*by_block, MARKET_SERIES.keys, trade_count)
    return breaches.withColumns(
        {"block": F.col("hit_at").cast("int"), "at": F.lit(None)}
    ).select(*queries.columns)


def _find_first_breach_ticks(queries: DataFrame, raw_ticks: DataFrame) -> DataFrame:
    """Return the time and price of the first later tick at or beyond each query's ``low`` or ``high``."""
    ticks = select_valid_ticks(raw_ticks).selectExpr(
        *MARKET_SERIES.keys,
        "tick_ms AS at",
        "false AS is_watch",
        "tick_id AS id",
        "price AS low",
        "price AS high",
    )
    market_stats = queries.groupBy(*MARKET_SERIES.keys).agg(
        F.min("at").alias("first"), F.count("*").alias("trades")
    )
    counts = market_stats.agg(F.count("*"), null_to_zero(F.sum("trades")))
    (market_count, trade_count), tick_count = run_concurrently(
        queries.sparkSession, [counts.first, raw_ticks.count]
    )
    blocks = Blocks.plan(
        union_all([ticks, queries]), _TIMELINE, total=tick_count + trade_count
    )
    block_queries = blocks.assign(queries)
    if blocks.cuts is not None:
        split_inputs = (
            blocks.assign(df.filter(blocks.is_cut)) for df in (queries, ticks)
        )
        block_queries = union_all(
            [block_queries, _advance_to_breach_block(*split_inputs, trade_count)]
        )
    if market_count <= _MAX_BROADCAST_MARKETS:
        ticks = (
            ticks.join(F.broadcast(market_stats), list(MARKET_SERIES.keys))
            .filter("at > first")
            .select(*ticks.columns)
        )
    return (
        _find_breaches(
            block_queries, blocks.assign(ticks), blocks.within.keys, trade_count
        )
        .groupBy(F.col("id").alias("trade_id"))
        .agg(
            F.timestamp_millis(F.min_by("hit_at", "block")).alias("exit_time"),
            F.min_by("hit_low", "block").alias("exit_price"),
        )
    )


def find_first_exits(trades: DataFrame, raw_ticks: DataFrame) -> DataFrame:
    """Return each trade's stop and target prices, and which was hit first, if either."""
    price = F.col("price")
    stop = F.col("stop_price")
    target = F.col("target_price")
    is_buy = F.col("side") == "buy"
    with_limits = trades.withColumn(
        "stop_price",
        F.coalesce(
            finite_or_null("stop_loss"), price * lookup_by_side(DEFAULT_STOP_FACTORS)
        ),
    ).withColumn("target_price", price + REWARD_TO_RISK * (price - stop))
    queries = with_limits.select(
        *MARKET_SERIES.keys,
        F.unix_millis("traded_at").alias("at"),
        F.lit(True).alias("is_watch"),
        F.col("trade_id").alias("id"),
        F.when(is_buy, stop).otherwise(target).alias("low"),
        F.when(is_buy, target).otherwise(stop).alias("high"),
    )
    stop_hit = F.when(is_buy, F.col("exit_price") <= stop).otherwise(
        F.col("exit_price") >= stop
    )
    outcome = F.when(stop_hit, "stop").when(~stop_hit, "target").otherwise("open")
    return with_limits.join(
        _find_first_breach_ticks(queries, raw_ticks), "trade_id", "left"
    ).select(
        "trade_id", stop, target, outcome.alias("outcome"), "exit_time", "exit_price"
    )
