"""Paper trading ledger: an order fills only if the account has enough cash or holdings.

Whether an order fills depends on the exact outcome of all earlier orders in its account, so each
account is processed sequentially. Different accounts run in parallel: tasks stream through them in sorted
order and keep only one account's balances in memory. An account too large for one task is split into
sequential fixed-size batches, each written to storage before the next starts from its balances.
Only five numeric columns go through the batches; the other columns are joined back in parallel.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.numeric import null_to_false, is_positive, null_to_zero
from tickloom.functions.orders import SIDES, STARTING_BALANCE
from tickloom.functions.series import MARKET_SERIES, Series
from tickloom.operators.accounts.fills import STATUSES, fill_in_order
from tickloom.operators.scaling.blocks import Blocks, get_min_block_rows
from tickloom.operators.scaling.joins import (
    latest_per_key,
    lookup,
    semi_join,
    union_all,
)
from tickloom.session import get_job_dir, materialize

ACCOUNT_MARKET_KEYS = ("account_id", *MARKET_SERIES.keys)
MILESTONE_PCT = 10

_ORDER_SERIES = Series(("account_id",), ("order_id",))
# Batching adds no parallelism, so the threshold for splitting an account is much higher than in other scans.
_BLOCKS_PER_BATCH = 40
_OUTCOME_COLUMNS = ("status", "cash_after", "position_after")


def validate_orders(raw_orders: DataFrame) -> DataFrame:
    """Add ``problem``, the first check that an order fails, or null if it is valid."""
    checks = {
        "bad_side": F.lower("side").isin(*SIDES),
        "bad_amount": is_positive("amount"),
        "bad_price": is_positive("price"),
    }
    failed_check = F.coalesce(
        *[F.when(~null_to_false(check), name) for name, check in checks.items()]
    )
    return raw_orders.withColumn("problem", failed_check)


def split_at_last_order(
    raw_orders: DataFrame, opening: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split orders into (new, stale); new orders follow their account's last order in the ``opening`` balances."""
    watermarks = opening.groupBy("account_id").agg(
        F.max("last_order_id").alias("last_order_id")
    )
    joined = lookup(raw_orders, watermarks, "account_id", "left")
    is_stale = null_to_false(F.col("order_id") <= F.col("last_order_id"))
    return joined.filter(~is_stale).select(*raw_orders.columns), joined.filter(
        is_stale
    ).select(*raw_orders.columns)


def execute_orders(
    raw_orders: DataFrame,
    opening: DataFrame | None = None,
    starting_cash: float = STARTING_BALANCE,
) -> DataFrame:
    """Deduplicate and execute orders, adding each order's ``status`` and the resulting cash and holding.

    ``opening`` holds the ``balances`` carried over from earlier orders.
    """
    market_key = F.xxhash64(*MARKET_SERIES.keys, F.length("venue"))
    units = F.when(F.lower("side") == "buy", F.col("amount")).otherwise(
        -F.col("amount")
    )
    orders = validate_orders(raw_orders.distinct())
    prepared = orders.withColumns(
        {"market": market_key, "units": F.when(F.col("problem").isNull(), units)}
    )
    if opening is not None:
        opening = opening.select(
            "account_id", market_key.alias("market"), "holding", "cash", "last_order_id"
        )
    blocks = Blocks.plan(
        raw_orders,
        _ORDER_SERIES,
        _BLOCKS_PER_BATCH * get_min_block_rows(raw_orders.sparkSession),
    )
    if blocks.cuts is None:
        executed = _execute_batch(prepared, opening, starting_cash)
    else:
        projected = prepared.select(
            "account_id", "order_id", "market", "units", "price"
        )
        outcomes = _execute_in_batches(projected, blocks, opening, starting_cash)
        executed = orders.join(
            outcomes.select("order_id", *_OUTCOME_COLUMNS), "order_id"
        )
    return executed.withColumn("status", F.get(F.lit(STATUSES), "status")).select(
        *orders.columns, *_OUTCOME_COLUMNS
    )


def _execute_in_batches(
    orders: DataFrame, blocks: Blocks, opening: DataFrame | None, starting_cash: float
) -> DataFrame:
    spark = orders.sparkSession
    job_dir = get_job_dir(orders.sparkSession, "ledger")
    blocks.assign(orders).write.partitionBy("block").parquet(f"{job_dir}/orders")
    staged_orders = spark.read.parquet(f"{job_dir}/orders")
    for batch_id in range(blocks.last_block + 1):
        batch = staged_orders.filter(F.col("block") == batch_id)
        _execute_batch(batch, opening, starting_cash).write.parquet(
            f"{job_dir}/executed/wave={batch_id}"
        )
        executed = spark.read.parquet(f"{job_dir}/executed/wave={batch_id}").selectExpr(
            "account_id",
            "market",
            "position_after AS holding",
            "cash_after AS cash",
            "order_id AS last_order_id",
        )
        history = executed if opening is None else executed.unionByName(opening)
        pending_accounts = staged_orders.filter(F.col("block") == batch_id + 1).select(
            "account_id"
        )
        opening = materialize(
            semi_join(
                latest_per_key(history, ["account_id", "market"], "last_order_id"),
                pending_accounts,
            )
        )
    return spark.read.parquet(f"{job_dir}/executed")


def _execute_batch(
    orders: DataFrame, opening: DataFrame | None, starting_cash: float
) -> DataFrame:
    cash = F.lit(float(starting_cash))
    holding = F.lit(0.0)
    if opening is not None:
        orders = lookup(orders, _account_cash(opening), "account_id", "left")
        orders = lookup(
            orders,
            opening.drop("cash", "last_order_id"),
            ["account_id", "market"],
            "left",
        )
        cash = F.coalesce("cash", cash)
        holding = null_to_zero("holding")
    prepared = orders.withColumns({"cash": cash, "holding": holding})
    schema = f"{prepared.schema.toDDL()}, status int, cash_after double, position_after double"
    sorted_df = prepared.repartition("account_id").sortWithinPartitions(
        "account_id", "order_id"
    )
    return sorted_df.mapInArrow(fill_in_order, schema)


def balances(executed: DataFrame, opening: DataFrame | None = None) -> DataFrame:
    """Return order counts and the holding and cash after the last order, per account and market."""
    is_filled = F.col("status") == "filled"
    updates = executed.select(
        *ACCOUNT_MARKET_KEYS,
        F.col("position_after").alias("holding"),
        F.col("cash_after").alias("cash"),
        is_filled.cast("bigint").alias("filled_count"),
        (~is_filled).cast("bigint").alias("refused_count"),
        F.col("order_id").alias("last_order_id"),
    )
    return (
        (updates if opening is None else union_all([updates, opening]))
        .groupBy(*ACCOUNT_MARKET_KEYS)
        .agg(
            *[
                F.max_by(name, "last_order_id").alias(name)
                for name in ("holding", "cash")
            ],
            *[F.sum(name).alias(name) for name in ("filled_count", "refused_count")],
            F.max("last_order_id").alias("last_order_id"),
        )
    )


def _account_cash(market_balances: DataFrame) -> DataFrame:
    return market_balances.groupBy("account_id").agg(
        F.max_by("cash", "last_order_id").alias("cash")
    )


def statements(market_balances: DataFrame) -> DataFrame:
    """Return ``balances`` with the account's current cash on every market row."""
    current = lookup(
        market_balances.drop("cash"), _account_cash(market_balances), "account_id"
    )
    return current.select(*market_balances.columns).drop("last_order_id")


def account_returns(
    market_balances: DataFrame,
    last_prices: DataFrame,
    starting_cash: float = STARTING_BALANCE,
) -> DataFrame:
    """Return each account's value and ROI at the last prices; holdings without a price are valued at 0."""
    return (
        lookup(market_balances, last_prices, MARKET_SERIES.keys, "left")
        .groupBy("account_id")
        .agg(
            F.max_by("cash", "last_order_id").alias("cash"),
            null_to_zero(F.sum(F.col("holding") * F.col("last_price"))).alias(
                "holdings_value"
            ),
        )
        .withColumn("total_value", F.col("cash") + F.col("holdings_value"))
        .withColumn(
            "roi_pct", 100 * (F.col("total_value") - starting_cash) / starting_cash
        )
        .withColumn("milestone", F.col("roi_pct") >= MILESTONE_PCT)
    )
