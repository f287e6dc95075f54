"""Tests that check smoothing, long-window averages and helper expressions against their definitions."""

from datetime import date
from statistics import NormalDist

import pytest
from pyspark.sql import functions as F

from tests import awkward
from tests.compare import assert_rows_equal, to_tuples
from tests.plain.data import DAY, mean, rolling
from tests.plain.stocks import smooth
from tickloom.functions.numeric import normal_cdf
from tickloom.functions.orders import size_by_cash, size_by_stop
from tickloom.functions.series import STOCK_SERIES, Series
from tickloom.functions.times import utc_day, utc_week
from tickloom.operators.prices.bars import with_returns
from tickloom.operators.prices.factors import index_returns, with_beta
from tickloom.operators.prices.regimes import with_band_regime
from tickloom.operators.prices.smoothing import (
    ema_rate,
    seeded_average,
    with_decayed_sums,
)
from tickloom.plans.accounts import trade_performance

BAR_SERIES = Series(("key",), ("bar_no",))


def create_series_df(spark, values):
    return spark.createDataFrame(
        [(0, *row) for row in enumerate(values)], "key int, bar_no int, x double"
    )


def test_smoothing_matches_reference_across_segments_for_any_span(spark):
    values = [1e150 * (2 + (n * n % 97) / 97) for n in range(9000)]
    spans = (2, 12, 400)
    averages = {
        f"span_{span}": seeded_average(F.col("x"), ema_rate(span), span, span + 3)
        for span in spans
    }
    actual_df = with_decayed_sums(
        create_series_df(spark, values), BAR_SERIES, averages
    ).select("bar_no", *averages)
    expected = [smooth(values, span + 3, span, 2 / (span + 1)) for span in spans]
    assert_rows_equal(actual_df.toArrow(), zip(range(9000), *expected))


@pytest.mark.parametrize("spans", [(12, 26), (2, 400), (400, 2)])
def test_chained_smoothing_uses_previous_step_output(spark, spans):
    values = [2 + (n * n % 97) / 97 for n in range(9000)]
    inner_span, outer_span = spans
    steps = (
        {"once": seeded_average(F.col("x"), ema_rate(inner_span), 1, 0)},
        {"twice": seeded_average(F.col("once"), ema_rate(outer_span), 1, 0)},
    )
    actual_df = with_decayed_sums(create_series_df(spark, values), BAR_SERIES, *steps)
    expected = smooth(
        smooth(values, 0, 1, 2 / (inner_span + 1)), 0, 1, 2 / (outer_span + 1)
    )
    assert actual_df.columns == ["key", "bar_no", "x", "once", "twice"]
    assert_rows_equal(
        actual_df.select("bar_no", "twice").toArrow(), enumerate(expected)
    )


def test_normal_cdf_matches_stdlib(spark):
    points = [-30.0, -8.0, -2.5, 0.0, 1e-9, 0.3, 1.96, 7.9, 1e300]
    actual = create_series_df(spark, points).select(normal_cdf(F.col("x"))).toArrow()
    assert actual[0].to_pylist() == pytest.approx(
        [NormalDist().cdf(x) for x in points], abs=1e-14
    )


def test_order_sizes(spark):
    sizes = [size_by_cash(cash, F.lit(2.0)) for cash in (5.0, 7.0)]
    sizes += [
        size_by_stop(F.lit(100.0), F.lit(stop), 10_000.0)
        for stop in (50.0, 150.0, 98.0, 100.0)
    ]
    assert tuple(spark.range(1).select(*sizes).first()) == (2, 4, 2, 2, 10, 10)


def test_literal_cap_limits_units_not_notional_value(spark):
    sizes = [
        size_by_stop(F.lit(100.0), F.lit(stop), 10_000.0, literal_cap=True)
        for stop in (98.0, 99.99, 100.0)
    ]
    assert tuple(spark.range(1).select(*sizes).first()) == (50, 1000, 1000)


def test_days_and_weeks_use_utc_regardless_of_session_time_zone(spark):
    late_sunday = F.lit("2023-01-01 23:59:59.999999Z").cast("timestamp")
    df = spark.range(1).select(
        utc_day(late_sunday),
        utc_week(late_sunday),
        utc_day(F.timestamp_micros(F.lit(-1))),
    )
    assert tuple(df.first()) == (
        date(2023, 1, 1),
        date(2022, 12, 26),
        date(1969, 12, 31),
    )


def test_profit_and_win_rate_match_known_values(spark, tmp_path):
    fills = [("buy", 100.0), ("sell", 110.0), ("buy", 110.0), ("sell", 120.0)]
    trades = [
        (n, 1, "v", "s", *fill, 1.0, None, awkward.WEEK_START + n * DAY)
        for n, fill in enumerate(fills)
    ]
    actual_df = trade_performance(
        spark, awkward.write_tables(tmp_path, bot_trades=trades)
    )
    assert to_tuples(actual_df.toArrow()) == [(1, 4, 20.0, 0.5)]


def test_constant_returns_give_neutral_regime_and_null_beta(spark):
    bars_df = spark.range(320).selectExpr(
        "'^BROAD' AS symbol",
        "date_add(date'2020-01-01', int(id)) AS bar_date",
        "pow(1.1, id) AS close_price",
    )
    actual_df = with_beta(
        with_band_regime(with_returns(bars_df, STOCK_SERIES)), index_returns(bars_df)
    ).filter("bar_no >= 252")
    assert to_tuples(
        actual_df.select("std_ret", "regime", "beta").distinct().toArrow()
    ) == [(0.0, "Neutral", None)]
