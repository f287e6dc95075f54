"""Tests for scans, shuffles and join strategies in physical query plans."""

import re
from itertools import takewhile

import pytest

from tickloom.functions.times import HOUR_MS
from tickloom.operators.prices.regimes import (
    build_feature_table,
    compute_strict_signals,
)
from tickloom.operators.prices.ticks import aggregate_ticks_to_bars
from tickloom.plans import accounts, backtests, markets, news
from tickloom.plans.inputs import InputTables


def get_physical_plan(spark, job, tables):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.maxMetadataStringLength", 10_000)
    return job(session, tables.folder)._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [
        markets.adaptive_strategy_selection,
        backtests.strategy_backtest,
        backtests.trailing_stop_curve,
    ],
)
def test_bars_are_shuffled_once_to_deduplicate_and_once_by_series(spark, tables, job):
    plan = get_physical_plan(spark, job, tables)
    assert (plan.count("Exchange"), plan.count("FileScan")) == (2, 1)


def unstored_features(spark, data_dir):
    return build_feature_table(InputTables(spark, data_dir).stock_returns())


@pytest.mark.parametrize("job", [unstored_features])
def test_smoothing_shares_one_sort_after_base_window_sort(spark, tables, job):
    sort_keys = re.findall(
        r"Sort \[symbol#[^,]*, (segment)?[^\]]*\]",
        get_physical_plan(spark, job, tables).split("Exchange")[0],
    )
    assert sort_keys == ["segment", ""]


def test_bar_aggregation_shuffles_ticks_once(spark, tables):
    plan = get_physical_plan(
        spark,
        lambda *args: aggregate_ticks_to_bars(InputTables(*args).raw("ticks"), HOUR_MS),
        tables,
    )
    bar_partitioning, tick_partitioning = re.findall(
        r"Exchange hashpartitioning\((.*)\)", plan
    )
    assert (
        "lane" in tick_partitioning
        and "tick_id" not in tick_partitioning + bar_partitioning
    )


@pytest.mark.parametrize(
    ("job", "column"),
    [(markets.tick_macd, "price"), (news.symbol_sentiment, "description")],
)
def test_deduplication_adds_no_extra_shuffle(spark, tables, job, column):
    assert not re.search(
        rf"(hashpartitioning|partial_first)\([^)]*\b{column}#",
        get_physical_plan(spark, job, tables),
    )


def test_exit_scan_shuffles_raw_ticks_once(spark, tables):
    lines = get_physical_plan(spark, accounts.trade_exit_scan, tables).splitlines()
    shuffle_count = 0
    for scan_index in (
        i for i, line in enumerate(lines) if "FileScan" in line and "tick_ms" in line
    ):
        path_to_root, depth = [], len(lines[scan_index])
        for line in reversed(lines[: scan_index + 1]):
            if (indent := re.search(r"\w", line).start()) < depth:
                path_to_root = [*path_to_root, line[indent:]]
                depth = indent
        pre_agg_nodes = takewhile(
            lambda node: not node.startswith(("MapInArrow", "HashAggregate")),
            path_to_root,
        )
        shuffle_count += sum(node.startswith("Exchange") for node in pre_agg_nodes)
    assert shuffle_count == 1


def test_per_bar_signals_require_no_join(spark, tables):
    plan = get_physical_plan(
        spark,
        lambda *args: compute_strict_signals(InputTables(*args).stock_returns()),
        tables,
    )
    assert (plan.count("Exchange"), plan.count("FileScan"), plan.count("Join")) == (
        2,
        1,
        0,
    )


def test_date_range_and_validation_filters_are_pushed_down(spark, tables):
    plan = get_physical_plan(spark, backtests.strategy_backtest, tables)
    pushed_filters, read_schema = re.search(
        r"PushedFilters: (.*), ReadSchema: (.*)", plan
    ).groups()
    assert (
        "GreaterThanOrEqual(open_ms,1640995200000)" in pushed_filters
        and "GreaterThan(close_price,0.0)" in pushed_filters
    )
    assert "fetched_at" not in read_schema


@pytest.mark.parametrize(
    "job",
    [
        accounts.trade_exit_scan,
        backtests.basket_backtest,
        markets.tick_var_approx,
        news.headline_window_sentiment,
        news.news_tfidf,
    ],
)
def test_plans_avoid_nested_loop_joins_row_udfs_and_single_partitions(
    spark, tables, job
):
    assert not re.search(
        "CartesianProduct|NestedLoop|BatchEvalPython|SinglePartition",
        get_physical_plan(spark, job, tables),
    )


@pytest.mark.parametrize(
    ("job", "key"),
    [
        (news.news_tfidf, "term"),
    ],
)
def test_exploded_rows_are_not_broadcast_despite_small_size_estimate(
    spark, tables, job, key
):
    plan = job(spark, tables.folder)._jdf.queryExecution().executedPlan().toString()
    assert set(re.findall(rf"(\w+Join) \[[^\]]*\b{key}#", plan)) == {"SortMergeJoin"}
