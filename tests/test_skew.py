"""Tests that hot keys are split across tasks without changing results."""

from types import SimpleNamespace

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.compare import assert_rows_equal, to_tuples
from tests.plain import accounts as plain_accounts
from tests.plain import markets as plain_markets
from tests.plain.data import to_records
from tickloom.functions.series import Series
from tickloom.operators.accounts.exits import find_first_breach
from tickloom.operators.accounts.fills import Account
from tickloom.operators.accounts.ledger import ACCOUNT_MARKET_KEYS, execute_orders
from tickloom.operators.prices.ticks import compute_tick_macd
from tickloom.operators.scaling.blocks import (
    MIN_ROWS_SETTING,
    Blocks,
    assign_bounded_blocks,
)
from tickloom.operators.scaling.joins import fan_out_join, lookup, salt_hot_keys
from tickloom.plans.accounts import trade_exit_scan

EVENTS = Series(("key",), ("time", "id"))


@pytest.fixture(scope="module")
def events(spark):
    """Return skewed events: half of the rows share one key, and half of those share one timestamp."""
    return spark.range(20_000).selectExpr(
        "if(id % 2 = 0, 'hot', string(id % 501)) AS key",
        "if(id % 4 = 0, 77, id * 7919 % 1000) AS time",
        "id",
    )


def test_hot_series_is_split_into_small_blocks(events):
    blocks = Blocks.plan(events, EVENTS)
    block_sizes = blocks.assign(events).groupBy("key", "block").count().collect()
    assert max(row["count"] for row in block_sizes) < 20_000 / 16
    assert {row.block for row in block_sizes if row.key == "hot"} == set(
        range(blocks.last_block + 1)
    )
    assert {row.block for row in block_sizes if row.key != "hot"} == {0}


def test_bounded_blocks_respect_size_limit_with_one_shuffle_partition(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 1)
    df = session.range(20_000).selectExpr(
        "'hot' AS key", "id % 7 AS time", "id % 3 AS id"
    )
    block_ids = (
        assign_bounded_blocks(df, EVENTS, 300)
        .orderBy("time", "id", "block")
        .toArrow()["block"]
        .to_numpy()
    )
    assert (np.diff(block_ids) >= 0).all() and np.bincount(block_ids).max() == 300


@pytest.mark.parametrize("cash", [1e3, 1e9])
@pytest.mark.parametrize("buys", [0.5, 0.9])
def test_speculative_fills_match_sequential_fills(cash, buys):
    rng = np.random.default_rng(0)
    markets = rng.integers(5, size=30_000)
    units = rng.choice(
        [1, -1, np.nan], 30_000, p=[buys, 0.98 - buys, 0.02]
    ) * rng.uniform(1, 9, 30_000)
    orders = markets, units, units * rng.uniform(40, 60, 30_000)

    def settle_in_batches(num_batches):
        account = Account(cash)
        account.holdings = dict.fromkeys(range(5), 0.0)
        batches = zip(*(np.split(column, num_batches) for column in orders))
        return np.hstack(
            [result for batch in batches for result in account.settle(*batch)]
        )

    assert (settle_in_batches(1) == settle_in_batches(100)).all()


def test_block_scans_match_full_series_windows(events):
    blocks = Blocks.plan(events, EVENTS)
    scanned_df = blocks.with_previous(
        blocks.with_running_sums(events, {"total": F.col("time")}), "id"
    )
    expected_df = events.select(
        "id", F.sum("time").over(EVENTS.so_far), EVENTS.lag("id")
    )
    actual_df = scanned_df.select("id", "total", F.col("previous.id").alias("before"))
    assert_rows_equal(actual_df.toArrow(), to_tuples(expected_df.toArrow()))


@pytest.mark.parametrize("block_rows", [40, 12_000, 10**6])
def test_tick_macd_is_independent_of_block_size(spark, block_rows):
    session = spark.newSession()
    session.conf.set(MIN_ROWS_SETTING, block_rows)
    ticks_df = session.range(30_000).selectExpr(
        "id AS tick_id",
        "'v' AS venue",
        "'s' AS symbol",
        "id div 3 AS tick_ms",
        "50 + 9 * sin(id * id) AS price",
    )
    prices = ticks_df.toArrow().sort_by("tick_id")["price"].to_pylist()
    expected = (
        plain_markets.ema(prices, 12),
        plain_markets.ema(prices, 26),
        plain_markets.macd_histogram(prices),
    )
    assert_rows_equal(
        compute_tick_macd(ticks_df).drop("venue", "symbol").toArrow(),
        zip(range(30_000), *expected),
    )


def test_hot_account_orders_are_executed_in_multiple_waves(spark):
    orders_df = spark.range(6000).selectExpr(
        "id AS order_id",
        "if(id % 7 = 0, id % 3, 1) AS account_id",
        "'v' AS venue",
        "if(id < 9 OR id > 5990, 'rare', string(id % 5)) AS symbol",
        "array('buy', 'sell', 'SELL', 'Buy', NULL)[pmod(hash(id), 5)] AS side",
        "double(1 + id % 40) AS amount",
        "50 + sin(id) AS price",
    )
    executed_df = execute_orders(orders_df)
    assert any("wave=1" in path for path in executed_df.inputFiles())
    expected = plain_accounts.paper_order_ledger(
        SimpleNamespace(raw=lambda name: to_records(orders_df.toArrow()))
    )
    assert_rows_equal(
        executed_df.select(
            "order_id", *ACCOUNT_MARKET_KEYS, "status", "cash_after", "position_after"
        ).toArrow(),
        expected,
    )


def test_aqe_splits_skewed_partitions_in_lookup_join(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", False)
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "8k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "8k"
    )
    skewed_df = session.range(50_000).selectExpr(
        "if(id % 10 > 0, 0, id) AS key", "xxhash64(id) AS value"
    )
    lookup_df = skewed_df.groupBy("key").agg(F.max("value").alias("highest"))

    def uses_skew_join(joined_df):
        result_df = joined_df.groupBy("key").agg(
            F.count_if(F.col("value") < F.col("highest"))
        )
        result_df.collect()
        return "skew=true" in result_df._jdf.queryExecution().executedPlan().toString()

    assert uses_skew_join(lookup(skewed_df, lookup_df, "key"))
    assert not uses_skew_join(skewed_df.join(lookup_df, "key"))


def test_salting_splits_only_hot_keys_and_preserves_matches(spark, events):
    right_df = spark.createDataFrame(
        [("hot", 1), ("hot", 2), ("3", 3), ("unused", 4)], "key string, extra int"
    )
    salted_df, replicated_df = salt_hot_keys(events, right_df, ["key"], 1000)
    assert (
        salted_df.groupBy("key", "lane").count().agg(F.max("count")).first()[0] < 1200
    )
    assert replicated_df.count() == 2 * 10 + 2
    expected = events.join(right_df, "key", "left").toArrow()
    assert_rows_equal(
        fan_out_join(events, right_df, ["key"], "left").toArrow(), to_tuples(expected)
    )


@given(
    st.lists(st.integers(0, 20), max_size=70), st.integers(-1, 21), st.integers(-1, 21)
)
@settings(deadline=None, database=None, derandomize=True)
def test_find_first_breach_matches_linear_search(prices, floor, ceiling):
    values = np.array(prices, float)
    starts = np.arange(len(prices) + 1)
    breach_indices = [
        i for i, price in enumerate(prices) if not floor < price < ceiling
    ] + [len(prices)]
    expected = [min(i for i in breach_indices if i >= start) for start in starts]
    assert (
        find_first_breach(values, values, starts, floor, ceiling).tolist() == expected
    )


def test_exit_scan_matches_reference_with_small_arrow_batches(spark, tables):
    session = spark.newSession()
    session.conf.set(MIN_ROWS_SETTING, 2)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    session.conf.set("spark.sql.shuffle.partitions", 2)
    assert_rows_equal(
        trade_exit_scan(session, tables.folder).toArrow(),
        plain_accounts.trade_exit_scan(tables),
    )
