"""Exponential smoothing implemented as window sums that run entirely in the JVM.

The recurrence ``y[t] = rate * y[t-1] + inflow[t]`` has the solution
``y[t] = rate^t * sum(inflow[k] / rate^k for k <= t)``, which is a running sum. The powers would
overflow on a long series, so the sum is computed in segments, each carrying over the final value of
the previous one. Segments are long enough that contributions from any earlier segment have decayed
to far below double precision.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.numeric import null_to_false, null_to_zero
from tickloom.functions.series import Series

# Bounds on rate ** (segment size): the lower bound prevents overflow, and the upper bound ensures
# that a segment's initial value has negligible weight by its end.
_MIN_DECAY_FACTOR = 1e-200
_NEGLIGIBLE_WEIGHT = 1e-30

MACD_SPANS = (12, 26, 9)


@dataclass(frozen=True)
class DecayedSum:
    """A running sum that is multiplied by ``rate`` on each row before ``inflow`` is added.

    Inputs accumulate without decay through row ``start``; the result is null before that row.
    """

    inflow: Column
    rate: float
    start: int = 0


def ema_rate(span: int) -> float:
    """Return the per-step decay factor of an exponential moving average (EMA) with the given span."""
    return 1 - 2 / (span + 1)


def seeded_average(
    value: Column, rate: float, seed_rows: int, start: int
) -> DecayedSum:
    """Define an EMA seeded at row ``start`` with the mean of the last ``seed_rows`` rows."""
    bar_no = F.col("bar_no")
    weight = F.when(bar_no > start, 1 - rate).when(
        bar_no > start - seed_rows, 1 / seed_rows
    )
    return DecayedSum(weight * value, rate, start)


def wilder_average(value: Column, period: int, start: int) -> DecayedSum:
    """Define Wilder's smoothing: an EMA with alpha = 1/period, seeded with the mean of ``period`` rows."""
    return seeded_average(value, 1 - 1 / period, period, start)


def ema_gap(change: Column, span: int) -> DecayedSum:
    """Define the price minus its EMA, with the EMA seeded at the first price.

    Tracking the gap instead of the average keeps it exactly 0 while the price is flat.
    """
    return DecayedSum(ema_rate(span) * null_to_zero(change), ema_rate(span))


def macd_histogram(gaps: Mapping[int, Column]) -> Column:
    """Compute the MACD line minus its signal line from the ``ema_gap`` of each of the three spans.

    An EMA of an EMA is a weighted sum of the two corresponding EMAs of the price itself,
    so the signal line needs no second pass over the series.
    """
    fast_span, slow_span, signal_span = MACD_SPANS

    def compute_signal_gap(span: int) -> Column:
        inner_rate = ema_rate(span)
        outer_rate = ema_rate(signal_span)
        return (
            outer_rate
            * (1 - inner_rate)
            / (inner_rate - outer_rate)
            * (gaps[span] - gaps[signal_span])
        )

    return compute_signal_gap(fast_span) - compute_signal_gap(slow_span)


def _decay_inputs(df: DataFrame, decays: Mapping[str, DecayedSum]) -> dict[str, Column]:
    """Return each sum's input. When resuming, the saved total replaces all inputs through the resume row."""
    if "resumed" not in df.columns:
        return {name: decay.inflow for name, decay in decays.items()}
    offset = F.col("bar_no") - F.col("resumed.bar_no")
    is_resume_row = offset == 0
    is_at_or_after_resume = ~null_to_false(offset < 0)
    return {
        name: F.when(is_resume_row, F.col(f"resumed.{name}")).when(
            is_at_or_after_resume, decay.inflow
        )
        for name, decay in decays.items()
    }


def with_decayed_sums(
    df: DataFrame, series: Series, *steps: Mapping[str, DecayedSum | Column]
) -> DataFrame:
    """Add each step's decayed sums and plain columns in order. ``df`` must have a zero-based ``bar_no``.

    A step may reference columns from earlier steps. All steps use the same segments, so they share one sort.
    To resume a series from saved state, add a ``resumed`` struct to its rows with the ``bar_no`` of
    one of them and the totals at that row. Earlier rows then get null totals.
    """
    rates = [
        value.rate
        for step in steps
        for value in step.values()
        if isinstance(value, DecayedSum)
    ]
    if not all(0 < rate <= 1 for rate in rates):
        raise ValueError("smoothing needs a period of at least 2")
    segment_size = min(
        (int(math.log(_MIN_DECAY_FACTOR, rate)) for rate in rates if rate < 1),
        default=0,
    )
    segment_col = f"segment_{segment_size}"
    if segment_size:
        df = df.withColumn(segment_col, F.floor(F.col("bar_no") / segment_size))
    for step in steps:
        decays = {
            name: value for name, value in step.items() if isinstance(value, DecayedSum)
        }
        cumsum_inputs = _decay_inputs(
            df, {name: decay for name, decay in decays.items() if decay.rate == 1}
        )
        plain_cols = {name: value for name, value in step.items() if name not in decays}
        df = df.withColumns(
            plain_cols
            | {
                name: F.sum(increment).over(series.so_far)
                for name, increment in cumsum_inputs.items()
            }
        )
        if fast_decays := {
            name: decay
            for name, decay in decays.items()
            if decay.rate**segment_size <= _NEGLIGIBLE_WEIGHT
        }:
            df = _with_segmented_totals(
                df, series, fast_decays, segment_col, segment_size
            )
        if slow_decays := {
            name: decay
            for name, decay in decays.items()
            if name not in cumsum_inputs | fast_decays
        }:
            df = with_decayed_sums(df, series, slow_decays)
    return df.drop(segment_col)


def _with_segmented_totals(
    df: DataFrame,
    series: Series,
    decays: Mapping[str, DecayedSum],
    segment_col: str,
    segment_size: int,
) -> DataFrame:
    bar_no = F.col("bar_no")
    offset = bar_no % segment_size
    midpoint = segment_size // 2
    segment_window = series.per(segment_col).so_far
    is_segment_end = offset == segment_size - 1
    # Ordering by segment first does not change the row order, but lets Spark reuse the existing sort.
    preceding_window = Series(
        series.keys, (segment_col, *series.order)
    ).window.rowsBetween(Window.unboundedPreceding, -1)
    segment_sums, totals = {}, {}
    for name, increment in _decay_inputs(df, decays).items():
        rate = decays[name].rate
        start = decays[name].start
        segment_sum = F.col(name)
        effective_offset = F.when(bar_no < start, start).otherwise(offset)
        scaled_sum = F.sum(increment * F.pow(rate, midpoint - effective_offset)).over(
            segment_window
        )
        segment_sums[name] = scaled_sum * F.pow(rate, offset - midpoint)
        prev_segment_sum = F.last(
            F.when(is_segment_end, segment_sum), ignorenulls=True
        ).over(preceding_window)
        totals[name] = F.when(
            bar_no >= start,
            segment_sum + null_to_zero(prev_segment_sum * F.pow(rate, offset + 1)),
        )
    return df.withColumns(segment_sums).withColumns(totals)
