"""Technical indicators computed on the output of ``bars.with_returns``.

An indicator is a list of steps, each a set of named columns that may depend on earlier steps.
``with_indicators`` merges the corresponding steps of any number of indicators, so they share
one shuffle and a few passes over the sorted bars. Columns that a job does not select are pruned.
"""

from functools import reduce
from itertools import zip_longest
from operator import or_

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.numeric import (
    TOLERANCE,
    above,
    to_flag,
    null_to_false,
    null_to_zero,
    to_signal,
)
from tickloom.functions.series import STOCK_SERIES, Series
from tickloom.operators.prices.smoothing import (
    MACD_SPANS,
    DecayedSum,
    ema_gap,
    ema_rate,
    macd_histogram,
    seeded_average,
    wilder_average,
    with_decayed_sums,
)
from tickloom.operators.scaling.tasks import Columns, scan_series

IndicatorSteps = list[dict[str, Column | DecayedSum]]

# The MACD line has the longest warm-up: it is null until its signal line would be defined.
WARM_UP_BARS = 33

# Running totals for the smoothed indicators and on-balance volume, used to resume a series
# incrementally; see ``smoothing.with_decayed_sums``.
RUNNING_TOTAL_COLUMNS = (
    "gain",
    "loss",
    "atr",
    "fast",
    "slow",
    "plus",
    "minus",
    "adx",
    "obv",
)


def with_indicators(
    bars: DataFrame, *indicators: IndicatorSteps, series: Series = STOCK_SERIES
) -> DataFrame:
    """Add the columns of all given indicators, including intermediate columns."""
    aligned_steps = zip_longest(*indicators, fillvalue={})
    return with_decayed_sums(
        bars, series, *(reduce(or_, steps) for steps in aligned_steps)
    )


def _price_change() -> Column:
    return F.col("close_price") - F.col("previous_close")


def _positive_part(value: Column) -> Column:
    return F.greatest(value, F.lit(0.0))


def _percent_of_total(part: Column, total: Column) -> Column:
    return F.when(total == 0, 0.0).otherwise(F.try_divide(100 * part, total))


def simple_rsi(series: Series, period: int = 14) -> Column:
    """Return gains as a percentage of absolute price changes over ``period`` bars; null if the price is flat."""
    change = _price_change()
    window = series.last(period)
    gain_ratio = F.try_divide(
        F.sum(_positive_part(change)).over(window), F.sum(F.abs(change)).over(window)
    )
    return F.when(F.col("bar_no") >= period - 1, 100 * gain_ratio)


def moving_averages(*lengths: int, series: Series = STOCK_SERIES) -> IndicatorSteps:
    """Define ``sma_<length>``, the simple moving average of the close, for each length."""
    return [{f"sma_{length}": series.mean("close_price", length) for length in lengths}]


def volatility(length: int = 20, series: Series = STOCK_SERIES) -> IndicatorSteps:
    """Define ``volatility``, the rolling sample standard deviation of returns."""
    return [{"volatility": series.deviation("ret", length)}]


def momentum(length: int = 10, series: Series = STOCK_SERIES) -> IndicatorSteps:
    """Define ``momentum``, the rolling mean of returns."""
    return [{"momentum": series.mean("ret", length)}]


def basic_indicators(series: Series = STOCK_SERIES) -> IndicatorSteps:
    """Define ``sma_20``, ``sma_50``, ``price_std``, the simple ``rsi`` and ``macd_hist``."""
    (averages,) = moving_averages(20, 50, series=series)
    rolling_stats = {
        "price_std": series.deviation("close_price", 20),
        "rsi": simple_rsi(series),
    }
    gaps = {f"gap_{span}": ema_gap(_price_change(), span) for span in MACD_SPANS}
    histogram = macd_histogram({span: F.col(f"gap_{span}") for span in MACD_SPANS})
    return [averages | rolling_stats | gaps, {"macd_hist": histogram}]


def wilder_indicators(period: int = 14) -> IndicatorSteps:
    """Define the smoothed ``rsi``, ``true_range``, its average ``atr`` and the ``macd`` line."""
    high = F.col("high_price")
    low = F.col("low_price")
    previous_close = F.col("previous_close")
    true_range = F.greatest(
        high - low, F.abs(high - previous_close), F.abs(low - previous_close)
    )
    fast, slow, _ = MACD_SPANS
    return [
        {"true_range": F.when(previous_close.isNotNull(), true_range)},
        {
            "gain": wilder_average(_positive_part(_price_change()), period, period),
            "loss": wilder_average(_positive_part(-_price_change()), period, period),
            "atr": wilder_average(F.col("true_range"), period, period),
            "fast": seeded_average(
                F.col("close_price"), ema_rate(fast), fast, slow - 1
            ),
            "slow": seeded_average(
                F.col("close_price"), ema_rate(slow), slow, slow - 1
            ),
        },
        {
            "rsi": _percent_of_total(F.col("gain"), F.col("gain") + F.col("loss")),
            "macd": F.when(
                F.col("bar_no") >= WARM_UP_BARS, F.col("fast") - F.col("slow")
            ),
        },
    ]


def adx(
    period: int = 14, trend_threshold: float = 25.0, series: Series = STOCK_SERIES
) -> IndicatorSteps:
    """Define the directional index ``dx``, its average ``adx`` and the 0/1 flag ``trending``."""

    def smooth_directional_movement(move: Column, opposite_move: Column) -> DecayedSum:
        directional_movement = F.when(
            (move > 0) & above(move, opposite_move), move
        ).otherwise(0.0)
        return DecayedSum(directional_movement, 1 - 1 / period, period - 1)

    up = F.col("up")
    down = F.col("down")
    plus = F.col("plus")
    minus = F.col("minus")
    dx = F.when(
        F.col("bar_no") >= period, _percent_of_total(F.abs(plus - minus), plus + minus)
    )
    return [
        {
            "up": F.col("high_price") - series.lag("high_price"),
            "down": series.lag("low_price") - F.col("low_price"),
        },
        {
            "plus": smooth_directional_movement(up, down),
            "minus": smooth_directional_movement(down, up),
        },
        {"dx": dx, "adx": wilder_average(dx, period, 2 * period - 1)},
        {"trending": to_flag(above("adx", trend_threshold))},
    ]


def bollinger_bands(
    length: int = 5, num_stddevs: float = 2.0, series: Series = STOCK_SERIES
) -> IndicatorSteps:
    """Define ``middle_band``, ``upper_band``, ``lower_band`` and the relative bandwidth ``squeeze``."""
    middle = F.col("middle_band")
    half_width = F.col("band_reach")
    return [
        {
            "middle_band": series.mean("close_price", length),
            "band_reach": num_stddevs
            * F.stddev_pop("close_price").over(series.last(length)),
        },
        {
            "upper_band": middle + half_width,
            "lower_band": middle - half_width,
            "squeeze": 2 * half_width / middle,
        },
    ]


def volume_flow(period: int = 14, series: Series = STOCK_SERIES) -> IndicatorSteps:
    """Define on-balance volume ``obv`` and the money flow index ``mfi``."""
    volume = F.col("volume").cast("double")
    window = series.last(period)
    typical_price = (
        F.col("high_price") + F.col("low_price") + F.col("close_price")
    ) / 3
    price_ratio = typical_price / series.lag(typical_price)
    direction = to_signal(
        price_ratio > 1 / (1 - TOLERANCE), price_ratio < 1 - TOLERANCE
    )
    flow = F.col("flow")
    inflow_ratio = F.try_divide(
        F.sum(_positive_part(flow)).over(window), F.sum(F.abs(flow)).over(window)
    )
    return [
        {
            "flow": direction * typical_price * volume,
            "obv": DecayedSum(
                F.coalesce(F.signum(_price_change()), F.lit(1)) * volume, rate=1
            ),
        },
        {"mfi": F.when(F.col("bar_no") >= period, 100 * null_to_zero(inflow_ratio))},
    ]


def unusual_volume(length: int = 20, series: Series = STOCK_SERIES) -> IndicatorSteps:
    """Define ``unusual_volume``, which flags volume more than two standard deviations above its rolling mean."""
    threshold = series.mean("volume", length) + 2 * series.deviation("volume", length)
    return [{"unusual_volume": null_to_false(F.col("volume") > threshold)}]


def percent_ranks(windows: np.ndarray) -> np.ndarray:
    """Return the percentile rank of each window's last value, averaging ties. Values must be non-negative."""
    num_less = (windows < windows[:, -1:] * (1 - TOLERANCE)).sum(axis=1)
    num_less_or_equal = (windows <= windows[:, -1:] / (1 - TOLERANCE)).sum(axis=1)
    return (num_less + num_less_or_equal + 1) / (2 * windows.shape[1])


def with_squeeze_rank(
    bands: DataFrame, length: int = 252, series: Series = STOCK_SERIES
) -> DataFrame:
    """Add ``squeeze_rank``, the rolling percentile rank of ``squeeze`` with ties averaged.

    Spark has no sliding rank, and building a year's array on every row is many times slower than
    comparing in NumPy. Unused columns are not pruned across this step, so select the required
    columns first.
    """

    def compute_rolling_rank(rows: pa.Table) -> Columns:
        values = rows["squeeze"].to_numpy()
        windows = sliding_window_view(
            np.append(np.full(length - 1, np.nan), values), length
        )
        return {
            "squeeze_rank": np.ma.array(
                percent_ranks(windows), mask=np.isnan(windows[:, 0])
            )
        }

    return scan_series(bands, series, compute_rolling_rank, "squeeze_rank double")
