"""Incremental computation of one stock's regime features from fixed-size state. Bars must arrive in time order.

The feature definitions match ``indicators`` and ``regimes.build_feature_table``.
"""

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tickloom.functions.numeric import above_with_tolerance
from tickloom.functions.ratios import PERIODS_PER_YEAR
from tickloom.operators.prices.indicators import (
    RUNNING_TOTAL_COLUMNS,
    WARM_UP_BARS,
    percent_ranks,
)
from tickloom.operators.prices.smoothing import MACD_SPANS, ema_rate

_PERIOD = 14
_BAND_BARS = 5
_VOLATILITY_BARS = 20
_SHORT_BARS = 50
_LONG_BARS = 200


class Memory(NamedTuple):
    """The bar count, latest high and low, smoothed totals and fixed-size FIFO buffers of recent values."""

    bars: int = 0
    high: float = np.nan
    low: float = np.nan
    totals: list[float] = [0.0] * len(RUNNING_TOTAL_COLUMNS)
    flows: list[float] = [0.0] * _PERIOD
    closes: list[float] = [np.nan] * (PERIODS_PER_YEAR + _BAND_BARS - 1)


STATE_SCHEMA = "bars long, high double, low double, totals array<double>, flows array<double>, closes array<double>"


class _IncrementalSmoother:
    """Computes ``smoothing.DecayedSum`` and ``smoothing.seeded_average`` over new bars, resuming from stored totals."""

    def __init__(self, totals: list[float], bar_no: np.ndarray):
        self.totals = dict(zip(RUNNING_TOTAL_COLUMNS, totals))
        self._bar_no = bar_no

    def decay(
        self, name: str, increments: np.ndarray, rate: float, start: int = 0
    ) -> np.ndarray:
        values = []
        for bar_no, increment in zip(
            self._bar_no.tolist(),
            np.where(np.isnan(increments), 0.0, increments).tolist(),
        ):
            self.totals[name] = (
                self.totals[name] * (rate if bar_no > start else 1) + increment
            )
            values.append(self.totals[name] if bar_no >= start else np.nan)
        return np.array(values)

    def average(
        self,
        name: str,
        values: np.ndarray,
        start: int,
        seed_rows: int = _PERIOD,
        rate: float = 1 - 1 / _PERIOD,
    ) -> np.ndarray:
        weights = np.where(
            self._bar_no > start,
            1 - rate,
            (self._bar_no > start - seed_rows) / seed_rows,
        )
        return self.decay(name, weights * values, rate, start)


def update_indicators(
    state: Memory,
    high: np.ndarray,
    low: np.ndarray,
    close: np.ndarray,
    volume: np.ndarray,
) -> tuple[dict[str, np.ndarray], Memory]:
    """Return the features for the new bars (NaN where not yet defined) and the updated state."""
    num_bars, (fast_span, slow_span, _) = len(close), MACD_SPANS
    bar_no = state.bars + np.arange(num_bars)
    closes = np.append(state.closes, close)
    highs = np.append(state.high, high)
    lows = np.append(state.low, low)
    prev_close = closes[-num_bars - 1 : -1]
    change = close - prev_close
    up_move = np.diff(highs)
    down_move = -np.diff(lows)
    smoother = _IncrementalSmoother(state.totals, bar_no)

    def get_trailing_windows(values: np.ndarray, window_size: int) -> np.ndarray:
        windows = sliding_window_view(values, window_size)
        return windows[len(windows) - num_bars :]

    gain = smoother.average("gain", np.maximum(change, 0), _PERIOD)
    loss = smoother.average("loss", np.maximum(-change, 0), _PERIOD)
    true_range = np.maximum.reduce(
        [high - low, np.abs(high - prev_close), np.abs(low - prev_close)]
    )
    macd = smoother.average(
        "fast", close, slow_span - 1, fast_span, ema_rate(fast_span)
    )
    macd -= smoother.average(
        "slow", close, slow_span - 1, slow_span, ema_rate(slow_span)
    )
    plus_dm = smoother.decay(
        "plus",
        up_move * ((up_move > 0) & above_with_tolerance(up_move, down_move)),
        1 - 1 / _PERIOD,
        _PERIOD - 1,
    )
    minus_dm = smoother.decay(
        "minus",
        down_move * ((down_move > 0) & above_with_tolerance(down_move, up_move)),
        1 - 1 / _PERIOD,
        _PERIOD - 1,
    )

    typical_price = (highs + lows + closes[-num_bars - 1 :]) / 3
    direction = 1.0 * above_with_tolerance(
        typical_price[1:], typical_price[:-1]
    ) - above_with_tolerance(typical_price[:-1], typical_price[1:])
    money_flows = np.append(state.flows, direction * typical_price[1:] * volume)
    mfi = _percent_of_total(
        get_trailing_windows(money_flows.clip(0), _PERIOD).sum(axis=1),
        get_trailing_windows(np.abs(money_flows), _PERIOD).sum(axis=1),
    )

    band_windows = sliding_window_view(closes, _BAND_BARS)
    squeeze_rank = percent_ranks(
        get_trailing_windows(
            _window_stddev(band_windows) / band_windows.mean(axis=1), PERIODS_PER_YEAR
        )
    )
    is_bull = above_with_tolerance(
        get_trailing_windows(closes, _SHORT_BARS).mean(axis=1),
        get_trailing_windows(closes, _LONG_BARS).mean(axis=1),
    )
    bars_since_warm_up = bar_no + 1 - WARM_UP_BARS
    features = {
        "bar_no": bar_no,
        "volatility": _window_stddev(
            get_trailing_windows(closes[1:] / closes[:-1] - 1, _VOLATILITY_BARS), ddof=1
        ),
        "rsi": _percent_of_total(gain, gain + loss),
        "macd": np.where(bars_since_warm_up > 0, macd, np.nan),
        "atr": smoother.average("atr", true_range, _PERIOD),
        "adx": smoother.average(
            "adx",
            _percent_of_total(np.abs(plus_dm - minus_dm), plus_dm + minus_dm),
            2 * _PERIOD - 1,
        ),
        "obv": smoother.decay(
            "obv", np.where(bar_no > 0, np.sign(change), 1) * volume, rate=1
        ),
        "mfi": np.where(bar_no >= _PERIOD, mfi, np.nan),
        "squeeze_rank": np.where(
            bars_since_warm_up >= PERIODS_PER_YEAR, squeeze_rank, np.nan
        ),
        "regime": (is_bull & (bars_since_warm_up >= _LONG_BARS)).astype(np.int32),
    }
    state_lists = (
        list(smoother.totals.values()),
        money_flows[num_bars:].tolist(),
        closes[num_bars:].tolist(),
    )
    return features, Memory(
        state.bars + num_bars, highs[-1].item(), lows[-1].item(), *state_lists
    )


def _percent_of_total(part: np.ndarray, total: np.ndarray) -> np.ndarray:
    return np.divide(100 * part, total, out=np.zeros(len(part)), where=total != 0)


def _window_stddev(windows: np.ndarray, ddof: int = 0) -> np.ndarray:
    """Return the standard deviation of each window, exactly 0 when all its values are equal."""
    return (windows - windows[:, :1]).std(axis=1, ddof=ddof)
