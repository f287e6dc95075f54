"""Reference implementations of the crypto bar, signal and backtest jobs."""

from datetime import datetime, timezone
from itertools import product
from statistics import median_low

from tests.plain.data import (
    pct_change,
    closes,
    deviation,
    safe_divide,
    is_greater,
    group_by,
    last,
    mean,
    ohlcv,
    positive,
    rolling,
)

START = datetime(2022, 1, 1, tzinfo=timezone.utc)
END = datetime(2023, 1, 1, tzinfo=timezone.utc)
RSI_GRID = [
    (p, high, low) for low, p, high in product((20, 25, 30), (7, 14, 21), (70, 75, 80))
]


def rsi(prices, period=14):
    deltas = [0.0] + [b - a for a, b in zip(prices, prices[1:])]
    return rolling(
        lambda w: safe_divide(100 * sum(d for d in w if d > 0), sum(map(abs, w))),
        deltas,
        period,
    )


def rsi_signals(prices, period=14, high=70, low=30):
    return [
        -1 if is_greater(v, high) else int(is_greater(low, v))
        for v in rsi(prices, period)
    ]


def fast_ma_above_slow(prices, short, long):
    indices = range(len(prices))
    return [
        is_greater(mean(last(prices, i, short)), mean(last(prices, i, long)))
        for i in indices
    ]


def cross_signals(prices, short=20, long=50):
    state = [
        int(is_above and i >= short)
        for i, is_above in enumerate(fast_ma_above_slow(prices, short, long))
    ]
    return [state[i] - state[i - 1] if i >= long - 1 else 0 for i in range(len(prices))]


def average_signals(prices):
    return [
        is_greater(p, sma) - is_greater(sma, p)
        for p, sma in zip(prices, rolling(mean, prices, 20))
    ]


def ema(values, span):
    averages = values[:1]
    for value in values[1:]:
        averages.append(averages[-1] + 2 / (span + 1) * (value - averages[-1]))
    return averages


def macd_histogram(prices):
    macd_line = [a - b for a, b in zip(ema(prices, 12), ema(prices, 26))]
    return [a - b for a, b in zip(macd_line, ema(macd_line, 9))]


def simulate_fills(prices, signals, cash=10_000.0, fee=0.0):
    """Return the final equity and a list of (bar index, side, units, notional before fees) trades."""
    units, trades = None, []
    for i, (price, signal) in enumerate(zip(prices, signals)):
        if signal == 1 and units is None:
            units = cash * (1 - fee) / price
            trades.append((i, "buy", units, cash))
        elif signal == -1 and units is not None:
            trades.append((i, "sell", units, units * price))
            cash, units = units * price * (1 - fee), None
    return cash if units is None else units * prices[-1], trades


def trade(prices, signals):
    final_equity, trades = simulate_fills(prices, signals)
    proceeds = [notional for _, side, _, notional in trades if side == "sell"]
    drawdown = max(
        (1 - equity / max(proceeds[: i + 1]) for i, equity in enumerate(proceeds)),
        default=0.0,
    )
    return final_equity, 100 * (final_equity / 10_000 - 1), len(trades), drawdown


def get_retained_bars(tables):
    bars_in_range = {
        m: [b for b in bars if START <= b.bar_time <= END]
        for m, bars in tables.markets.items()
    }
    return {market: bars for market, bars in bars_in_range.items() if bars}


def mean_strategy_return(prices):
    return mean(
        [trade(prices, strategy(prices))[1] for strategy in STRATEGIES.values()]
    )


STRATEGIES = {"MA": cross_signals, "RSI": rsi_signals}


def candle_merge(tables):
    return [
        (*m, b.bar_time, b.row_id, *ohlcv(b))
        for m, bars in tables.markets.items()
        for b in bars
    ]


def candle_history_backfill(tables):
    for market, bars in tables.markets.items():
        if backfilled := [bar for bar in bars if bar.bar_time >= START]:
            time_range = backfilled[0].bar_time, backfilled[-1].bar_time
            yield *market, len(backfilled), *time_range, backfilled[
                -1
            ].close_price, sum(b.volume for b in backfilled)


def stream_candle_cache(tables):
    for market, bars in tables.markets.items():
        for age, bar in enumerate(reversed(bars[-100:])):
            yield *market, bar.bar_time, age, bar.row_id, *ohlcv(bar)


def _resample_ticks(ticks, period):
    for start, window_ticks in group_by(ticks, period).items():
        prices = [tick.price for tick in window_ticks]
        volume = sum(tick.amount for tick in window_ticks if positive(tick.amount))
        yield start, prices[0], max(prices), min(prices), prices[-1], volume, len(
            prices
        )


def bars_from_ticks(tables):
    for market, ticks in tables.ticks.items():
        for timeframe, period in (("1h", "hour"), ("1d", "day")):
            yield from (
                (*market, timeframe, *bar) for bar in _resample_ticks(ticks, period)
            )


def stream_hourly_bars(tables):
    return [
        (*m, *bar)
        for m, ticks in tables.ticks.items()
        for bar in _resample_ticks(ticks, "hour")
    ]


def market_status_snapshot(tables):
    for market in tables.markets.keys() | tables.ticks.keys():
        bars = tables.markets.get(market, [])
        ticks = tables.ticks.get(market)
        latest = (bars[-1].bar_time, bars[-1].close_price) if bars else (None, None)
        yield *market, market[1].split("/")[0], closes(
            bars[-24:]
        ), *latest, ticks and ticks[-1].price


def tick_macd(tables):
    for market, ticks in tables.ticks.items():
        prices = [tick.price for tick in ticks]
        for tick, *values in zip(
            ticks, ema(prices, 12), ema(prices, 26), macd_histogram(prices)
        ):
            yield tick.tick_id, *market, *values


def strategy_signals(tables):
    for market, bars in tables.markets.items():
        prices = closes(bars)
        trend = [
            1 if is_above and i >= 49 else -1
            for i, is_above in enumerate(fast_ma_above_slow(prices, 20, 50))
        ]
        for bar, *values in zip(
            bars, cross_signals(prices), trend, rsi(prices), rsi_signals(prices)
        ):
            yield *market, bar.bar_time, *values


def adaptive_strategy_selection(tables):
    for market, bars in tables.markets.items():
        prices = closes(bars)
        signals = {name: strategy(prices) for name, strategy in STRATEGIES.items()}
        ma_scores, rsi_scores = (
            rolling(
                mean,
                [None] + [s * r for s, r in zip(values[1:], pct_change(prices)[1:])],
                30,
            )
            for values in signals.values()
        )
        for i, bar in enumerate(bars):
            selected = (
                "RSI"
                if ma_scores[i] is not None and rsi_scores[i] - ma_scores[i] > 1e-12
                else "MA"
            )
            yield *market, bar.bar_time, ma_scores[i], rsi_scores[i], selected, signals[
                selected
            ][i]


def stream_strategy_signals(tables):
    for (market, bars), (name, strategy) in product(
        tables.markets.items(), STRATEGIES.items()
    ):
        for bar, signal in zip(bars, strategy(closes(bars))):
            if signal:
                side, stop_factor = ("buy", 0.98) if signal > 0 else ("sell", 1.02)
                yield *market, bar.bar_time, name, side, bar.close_price, bar.close_price * stop_factor


def stream_volatility_alerts(tables):
    for market, bars in tables.markets.items():
        prices = closes(bars)
        for i, bar in enumerate(bars):
            window = last(prices, i, 24)
            metrics = {
                "range": (max(window) - min(window)) / mean(window),
                "returns": deviation(pct_change(last(prices, i, 100))[1:]) or 0,
            }
            yield from (
                (*market, bar.bar_time, *item)
                for item in metrics.items()
                if item[1] > 0.05
            )


volatility_alert_history = stream_volatility_alerts


def strategy_backtest(tables):
    for (market, bars), (name, strategy) in product(
        get_retained_bars(tables).items(), STRATEGIES.items()
    ):
        yield *market, name, *trade(closes(bars), strategy(closes(bars)))


def backtest_trades(tables):
    for (market, bars), (name, strategy) in product(
        get_retained_bars(tables).items(), STRATEGIES.items()
    ):
        for i, side, units, notional in simulate_fills(
            closes(bars), strategy(closes(bars))
        )[1]:
            yield *market, name, bars[i].bar_time, side, bars[
                i
            ].close_price, units, notional


def custom_strategy_backtest(tables):
    strategies = {
        **STRATEGIES,
        "SMA20": average_signals,
        "RSI": lambda prices: rsi_signals(prices, 7, 80, 20),
    }
    for (market, bars), (name, strategy) in product(
        get_retained_bars(tables).items(), strategies.items()
    ):
        yield *market, name, *trade(closes(bars), strategy(closes(bars)))[:3]


def tick_to_backtest(tables):
    for (market, ticks), (name, strategy) in product(
        tables.ticks.items(), STRATEGIES.items()
    ):
        prices = [bar[4] for bar in _resample_ticks(ticks, "hour")]
        yield *market, name, len(prices), *trade(prices, strategy(prices))


def rsi_grid_search(tables, grid=RSI_GRID):
    return _grid_search(
        [closes(bars) for bars in get_retained_bars(tables).values()], rsi_signals, grid
    )


def _grid_search(series, strategy, grid):
    rows = []
    for params in grid:
        results = [trade(prices, strategy(prices, *params)) for prices in series]
        score = mean([result[1] for result in results]) if results else None
        rows.append((*params, len(series), score, sum(result[2] for result in results)))
    best = max(rows, key=lambda row: row[4] or 0)
    return [(*row, row is best) for row in rows]


def reversion_signals(prices, lookback, low, high):
    pct_of_sma = [
        safe_divide(100 * price, sma)
        for price, sma in zip(prices, rolling(mean, prices, lookback))
    ]
    return [is_greater(low, pct) - is_greater(pct, high) for pct in pct_of_sma]


def resample_closes(bars, hours):
    return list(
        {bar.open_ms // (hours * 3_600_000): bar.close_price for bar in bars}.values()
    )


def strategy_timeframe_search(tables):
    grid = [
        (n, low, high) for high, n, low in product((102, 105), (10, 20, 50), (95, 98))
    ]
    for timeframe, hours in (("1h", 1), ("4h", 4), ("1d", 24)):
        series = [
            resample_closes(bars, hours) for bars in get_retained_bars(tables).values()
        ]
        yield from (
            (timeframe, *row) for row in _grid_search(series, reversion_signals, grid)
        )


def market_grid_search(tables):
    for market, bars in get_retained_bars(tables).items():
        prices = closes(bars)
        if lookbacks := [n for n in (10, 20, 50, 100, 200) if 4 * n <= len(prices)]:
            median_move = median_low(map(abs, pct_change(prices)[1:]))
            thresholds = (
                dict.fromkeys(100 + sign * 100 * k * median_move for k in (2, 4, 8))
                for sign in (-1, 1)
            )
            grid = list(product(lookbacks, *thresholds))
            results = [
                trade(prices, reversion_signals(prices, *params))[1:3]
                for params in grid
            ]
            best = next(
                n
                for n, (score, _) in enumerate(results)
                if score >= max(results)[0] - 1e-9
            )
            yield from (
                (*market, n, *grid[n], *result, n == best)
                for n, result in enumerate(results)
            )


def history_pages(tables, page_size=1000):
    for market in group_by(tables.raw("candles"), "venue", "symbol"):
        cursor, page_number = round(1000 * START.timestamp()), 0
        while page := [
            bar for bar in tables.markets.get(market, []) if bar.open_ms >= cursor
        ][:page_size]:
            page_stats = (
                page[0].bar_time,
                page[-1].bar_time,
                page[-1].close_price,
                sum(bar.volume for bar in page),
            )
            yield *market, page_number, cursor, len(page), *page_stats
            cursor, page_number = page[-1].open_ms + 1, page_number + 1
        yield *market, page_number, cursor, 0, None, None, None, 0.0


def average_pair_score(tables, short, long):
    series = [closes(bars) for bars in get_retained_bars(tables).values()]
    return mean(
        [trade(prices, cross_signals(prices, short, long))[1] for prices in series]
    )


def walk_forward_grid_search(tables):
    for market, bars in tables.markets.items():
        prices = closes(bars)
        signals = {params: rsi_signals(prices, *params) for params in RSI_GRID}
        for fold, end in enumerate(range(252, len(bars) - 63, 63)):
            train, test = slice(end - 252, end), slice(end, end + 63)
            scores = {
                params: trade(prices[train], signals[params][train])[1]
                for params in RSI_GRID
            }
            best = next(
                params
                for params in RSI_GRID
                if scores[params] >= max(scores.values()) - 1e-9
            )
            test_score = trade(prices[test], signals[best][test])[1]
            yield *market, fold, bars[end].bar_time, *best, scores[best], test_score


def lookback_sequences(tables):
    for market, bars in tables.markets.items():
        prices = closes(bars)
        low, high = min(prices), max(prices)
        scaled = [safe_divide(price - low, high - low) or 0.0 for price in prices]
        fold_size = max(len(bars) - 60, 0) // 6
        folds = [-1] * (len(bars) - 5 * fold_size) + [
            fold for fold in range(5) for _ in range(fold_size)
        ]
        for i in range(60, len(bars)):
            yield *market, bars[i].bar_time, scaled[i - 60 : i], scaled[i], folds[i]
