"""Tests that task count, rather than task size, scales with tick volume without changing results."""

import re

import pytest

from tests.compare import assert_rows_equal, to_tuples
from tickloom.functions.times import HOUR_MS
from tickloom.operators.prices.ticks import aggregate_ticks_to_bars
from tickloom.operators.scaling.tasks import TASK_ROWS_SETTING
from tickloom.plans import backtests, markets
from tickloom.plans.inputs import InputTables


def create_twenty_partition_session(spark, tables):
    session = spark.newSession()
    session.conf.set(
        TASK_ROWS_SETTING,
        -(-InputTables(spark, tables.folder).raw("ticks").count() // 20),
    )
    return session


def get_max_shuffle_partitions(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return max(map(int, re.findall(r"Exchange hashpartitioning\(.*, (\d+)\)", plan)))


def hourly_bars(spark, data_dir):
    return aggregate_ticks_to_bars(InputTables(spark, data_dir).raw("ticks"), HOUR_MS)


@pytest.mark.parametrize(
    "job", [hourly_bars, markets.tick_macd, backtests.tick_to_backtest]
)
def test_shuffle_partitions_scale_with_tick_count(spark, tables, job):
    baseline_df = job(spark, tables.folder)
    scaled_df = job(create_twenty_partition_session(spark, tables), tables.folder)
    assert get_max_shuffle_partitions(baseline_df) == 8 and get_max_shuffle_partitions(
        scaled_df
    ) in (19, 20)
    assert_rows_equal(scaled_df.toArrow(), to_tuples(baseline_df.toArrow()))


@pytest.mark.parametrize("job", [hourly_bars, backtests.tick_to_backtest])
def test_downstream_bar_partitions_scale_with_tick_count(spark, tables, job):
    plan = (
        job(create_twenty_partition_session(spark, tables), tables.folder)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert set(re.findall(r"Exchange hashpartitioning\(.*, (\d+)\)", plan)) in (
        {"19"},
        {"20"},
    )
