"""Tests for parameter searches (one row per candidate) against a reference backtest per candidate."""

import math
import re
from itertools import product

import numpy as np
import pytest

from tests.compare import assert_rows_equal, close, to_tuples
from tests.jobs import of
from tests.plain import markets as plain
from tests.plain.data import closes, last, mean
from tickloom.operators.backtesting.bounds import register_parameter_grid, search_bounds
from tickloom.plans.backtests import SEARCH_BOUNDS, strategy_bounds_search
from tickloom.plans.inputs import InputTables

MEAN_REVERSION_GRID = {
    "lookback": (2, 6),
    "buy_below": (95.0, 99.5),
    "sell_above": (101, 104.5),
}


def reference_score(tables, signal_fn):
    results = [
        plain.trade(closes(bars), signal_fn(bars))
        for bars in plain.get_retained_bars(tables).values()
    ]
    return (
        len(results),
        mean([result[1] for result in results]),
        sum(result[2] for result in results),
    )


def test_query_plan_does_not_grow_with_candidate_count(spark, tables):
    def get_normalized_plan(num_candidates):
        result_df = search_bounds(
            InputTables(spark, tables.folder).market_bars(),
            SEARCH_BOUNDS["MA"],
            num_candidates,
            seed=1,
        )
        return re.sub(
            r"\d+", "", result_df._jdf.queryExecution().optimizedPlan().toString()
        )

    assert get_normalized_plan(2) == get_normalized_plan(999)


def test_sql_parameter_grid_returns_cartesian_product_per_row(spark):
    grids = {
        "a": ([7, 14], [0.5, 1.5, 2.5], ["x"]),
        "b": ([3], [9.0], ["y", None]),
        "c": ([], [1.0], None),
    }
    schema = (
        "market string, periods array<int>, levels array<double>, tags array<string>"
    )
    choices_df = spark.createDataFrame(
        [(market, *grid) for market, grid in grids.items()], schema
    )
    register_parameter_grid(spark)
    query = """
        SELECT market, candidate, period, level, tag
        FROM {choices}, LATERAL parameter_grid(period => periods, level => levels, tag => tags)"""
    expected = [
        (m, n, *values)
        for m, grid in grids.items()
        if all(grid)
        for n, values in enumerate(product(*grid))
    ]
    assert_rows_equal(spark.sql(query, choices=choices_df).toArrow(), expected)
