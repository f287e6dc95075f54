"""Plain-Python reference implementations of stock indicators, signals and backtests."""

import math
from functools import cache
from itertools import accumulate
from types import SimpleNamespace

import numpy as np

from tests.plain import markets, news
from tests.plain.data import (
    pct_change,
    closes,
    deviation,
    safe_divide,
    finite,
    is_greater,
    group_by,
    growth_curve,
    compute_performance_ratios,
    mean,
    ohlcv,
    once,
    sort_by,
    positive,
    rolling,
    sharpe,
    compute_tail_risk,
)


def smooth(values, start, seed_rows, alpha):
    averages = [None] * min(start, len(values))
    for i in range(start, len(values)):
        seed = mean(values[start + 1 - seed_rows : start + 1])
        averages.append(
            seed if i == start else averages[-1] + alpha * (values[i] - averages[-1])
        )
    return averages


def _percent_of_total(part, other):
    return None if part is None else safe_divide(100 * part, part + other) or 0.0


def _percentile_rank(window):
    smaller = sum(is_greater(window[-1], value) for value in window)
    larger = sum(is_greater(value, window[-1]) for value in window)
    return (smaller + (len(window) - smaller - larger + 1) / 2) / len(window)


def _directional_index(bars):
    plus_dm, minus_dm, dx = 0.0, 0.0, [None]
    for i, (prev_bar, bar) in enumerate(zip(bars, bars[1:]), start=1):
        up_move = bar.high_price - prev_bar.high_price
        down_move = prev_bar.low_price - bar.low_price
        decay = 13 / 14 if i > 13 else 1
        plus_dm = plus_dm * decay + (
            up_move if up_move > 0 and is_greater(up_move, down_move) else 0
        )
        minus_dm = minus_dm * decay + (
            down_move if down_move > 0 and is_greater(down_move, up_move) else 0
        )
        dx.append(
            (safe_divide(100 * abs(plus_dm - minus_dm), plus_dm + minus_dm) or 0.0)
            if i > 13
            else None
        )
    return dx


def _columns(bars):
    prices = closes(bars)
    volumes = [bar.volume for bar in bars]
    changes = [0.0] + [b - a for a, b in zip(prices, prices[1:])]
    cols = {"ret": pct_change(prices), "dx": _directional_index(bars)}
    cols |= {f"sma_{n}": rolling(mean, prices, n) for n in (5, 20, 50, 200)}
    cols["volatility"], cols["momentum"] = rolling(deviation, cols["ret"], 20), rolling(
        mean, cols["ret"], 10
    )
    cols["price_std"] = rolling(deviation, prices, 20)
    avg_gain, avg_loss = (
        smooth([max(sign * change, 0) for change in changes], 14, 14, 1 / 14)
        for sign in (1, -1)
    )
    cols["rsi"] = list(map(_percent_of_total, avg_gain, avg_loss))
    cols["true_range"] = [None] + [
        max(
            bar.high_price - bar.low_price,
            abs(bar.high_price - prev_close),
            abs(bar.low_price - prev_close),
        )
        for prev_close, bar in zip(prices, bars[1:])
    ]
    cols["atr"], cols["adx"] = smooth(cols["true_range"], 14, 14, 1 / 14), smooth(
        cols["dx"], 27, 14, 1 / 14
    )
    fast_ema = smooth(prices, 25, 12, 2 / 13)
    slow_ema = smooth(prices, 25, 26, 2 / 27)
    cols["macd"] = [
        fast_ema[i] - slow_ema[i] if i >= 33 else None for i in range(len(bars))
    ]
    cols["reach"] = rolling(lambda w: 2 * deviation(w, 0), prices, 5)
    cols["squeeze"] = rolling(lambda w: 4 * deviation(w, 0) / mean(w), prices, 5)
    cols["year_rank"] = rolling(_percentile_rank, cols["squeeze"], 252)
    cols["obv"] = list(
        accumulate(
            [volumes[0]]
            + [np.sign(change) * v for change, v in zip(changes[1:], volumes[1:])]
        )
    )
    typical_prices = [
        (bar.high_price + bar.low_price + bar.close_price) / 3 for bar in bars
    ]
    money_flows = [
        (is_greater(b, a) - is_greater(a, b)) * b * v
        for a, b, v in zip(typical_prices, typical_prices[1:], volumes[1:])
    ]
    cols["mfi"] = rolling(
        lambda w: _percent_of_total(
            sum(f for f in w if f > 0), -sum(f for f in w if f < 0)
        ),
        [None] + money_flows,
        14,
    )
    cols["unusual"] = [
        bool(v)
        for v in rolling(lambda w: w[-1] > mean(w) + 2 * deviation(w), volumes, 20)
    ]
    cols["highest"] = list(accumulate(prices, max))
    return cols


def _add_signals(bar):
    bar.signal = 1 if (bar.momentum or 0) > 0 else -1
    bar.squeeze_rank = bar.year_rank if bar.number >= 284 else None
    bar.regime = int(bar.number >= 232 and is_greater(bar.sma_50, bar.sma_200))
    if bar.number < 33:
        return
    macd = 0 if abs(bar.macd) <= 1e-9 * bar.close_price else bar.macd
    in_squeeze = bar.squeeze_rank is not None and bar.squeeze_rank < 0.2
    if bar.regime:
        bar.basic = sum([bar.rsi < 30, macd > 0])
        bar.strict = sum(
            [bar.rsi < 30 and bar.mfi < 20, macd > 0 and bar.adx > 25, in_squeeze]
        )
    else:
        bar.basic = -sum([bar.rsi > 70, macd < 0])
        bar.strict = -sum(
            [bar.rsi > 70 and bar.mfi > 80, macd < 0 and bar.adx > 25, in_squeeze]
        )


@cache
def indicators(tables):
    """Return each stock's bars with all indicators and signals added as attributes."""
    bars_by_symbol = {}
    for symbol, bars in tables.stocks.items():
        columns = _columns(bars)
        bars_by_symbol[symbol] = [
            SimpleNamespace(
                **vars(bar),
                number=i,
                key=(symbol, bar.bar_date),
                **dict(zip(columns, row)),
            )
            for i, (bar, *row) in enumerate(zip(bars, *columns.values()))
        ]
        for enriched_bar in bars_by_symbol[symbol]:
            _add_signals(enriched_bar)
    return bars_by_symbol


def days(tables, start=0):
    return [bar for bars in indicators(tables).values() for bar in bars[start:]]


def stock_bars(tables):
    return [
        (symbol, bar.bar_date, bar.row_id, *ohlcv(bar))
        for symbol, bars in tables.stocks.items()
        for bar in bars
    ]


def basic_indicators(tables):
    for bars in indicators(tables).values():
        for bar, *oscillators in zip(
            bars, markets.rsi(closes(bars)), markets.macd_histogram(closes(bars))
        ):
            yield *bar.key, bar.ret, bar.sma_20, bar.sma_50, bar.price_std, *oscillators


def wilder_indicators(tables):
    return [
        (*bar.key, bar.rsi, bar.true_range, bar.atr, bar.macd) for bar in days(tables)
    ]


def adx_trend(tables):
    return [
        (*bar.key, bar.dx, bar.adx, int(is_greater(bar.adx, 25)))
        for bar in days(tables)
    ]


def bollinger_squeeze(tables):
    for bar in days(tables):
        bands = (
            (bar.sma_5 + bar.reach, bar.sma_5 - bar.reach)
            if bar.sma_5
            else (None, None)
        )
        yield *bar.key, bar.sma_5, *bands, bar.squeeze, bar.year_rank


def volume_flow_indicators(tables):
    return [(*bar.key, bar.obv, bar.mfi, bar.unusual) for bar in days(tables)]


def bucketed_indicators(tables):
    return [
        (*bands[:-1], bar.obv, bar.mfi)
        for bands, bar in zip(bollinger_squeeze(tables), days(tables))
    ]


def daily_market_update(tables):
    for bar in days(tables, 33):
        yield *bar.key, bar.close_price, bar.ret, bar.volatility, bar.rsi, bar.macd, bar.atr, bar.adx, bar.obv, bar.mfi


def indicator_feature_table(tables):
    for bar, row in zip(days(tables, 33), daily_market_update(tables)):
        yield *row[:4], math.log1p(bar.ret), *row[4:], bar.squeeze_rank, bar.regime


def stream_indicators(tables):
    for *_, bar in indicators(tables).values():
        yield *bar.key, bar.number + 1, bar.close_price, bar.volatility, bar.rsi, bar.macd, bar.atr, bar.obv


def regime_rule_signals(tables):
    return [(*bar.key, bar.regime, bar.basic, bar.strict) for bar in days(tables, 33)]


def return_band_regimes(tables):
    for bars in indicators(tables).values():
        returns = [bar.ret for bar in bars[49:]]
        for bar, mean_ret, std_ret in zip(
            bars[49:], rolling(mean, returns, 252), rolling(deviation, returns, 252)
        ):
            direction = (
                0
                if mean_ret is None
                else (bar.ret > mean_ret + std_ret) - (bar.ret < mean_ret - std_ret)
            )
            yield *bar.key, bar.ret, mean_ret, std_ret, ("Neutral", "Bull", "Bear")[
                direction
            ]


def _get_company_fact(tables, symbol, column):
    values = [
        getattr(row, column)
        for row in tables.raw("company_facts")
        if row.symbol == symbol
    ]
    return values[0] if values and finite(values[0]) else None


def _compute_style_factors(tables, bars):
    book_value = _get_company_fact(tables, bars[0].symbol, "book_value")
    prices = closes(bars)
    value_factor = [
        safe_divide(book_value, bar.close_price * bar.volume) for bar in bars
    ]
    return value_factor, [
        p / prices[i - 252] - p / prices[i - 20] if i >= 252 else None
        for i, p in enumerate(prices)
    ]


def factor_exposures(tables):
    index_returns = tables.stock_returns.get("^BROAD", {})
    for bars in indicators(tables).values():
        return_pairs = []
        for bar, value, momentum in zip(bars, *_compute_style_factors(tables, bars)):
            beta = None
            if bar.ret is not None and bar.bar_date in index_returns:
                return_pairs.append((bar.ret, index_returns[bar.bar_date]))
                beta = (
                    safe_divide(*np.cov(return_pairs[-252:], rowvar=False)[1])
                    if len(return_pairs) >= 252
                    else None
                )
            size = math.log(bar.close_price * bar.volume) if bar.volume else None
            yield *bar.key, beta, size, value, momentum, bar.volatility


def extended_signals(tables):
    sentiments = {
        symbol: sentiment for symbol, _, sentiment, _ in news.symbol_sentiment(tables)
    }
    for symbol, bars in indicators(tables).items():
        pe = _get_company_fact(tables, symbol, "trailing_pe")
        static_signals = (sentiments[symbol] > 1e-12) - (sentiments[symbol] < -1e-12), (
            0 if pe is None else (pe < 15) - (pe > 30)
        )
        factor_signals = [
            rolling(lambda w: is_greater(w[-1], mean(w)), f, 252)
            for f in _compute_style_factors(tables, bars)
        ]
        for bar in bars[33:]:
            signals = *static_signals, *[
                int(bool(factor[bar.number])) for factor in factor_signals
            ]
            yield *bar.key, bar.strict, *signals, bar.strict + sum(signals)


def company_features(tables):
    facts = group_by(tables.raw("company_facts"), "symbol")
    columns = (
        "trailing_pe",
        "price_to_book",
        "dividend_yield",
        "book_value",
        "debt_to_equity",
    )
    for symbol in {row.symbol for row in tables.raw("stock_bars")}:
        pixels = [
            v
            for row in facts.get(symbol, [])
            for v in row.satellite_pixels or []
            if finite(v)
        ]
        card_counts = [
            v for row in facts.get(symbol, []) for v in row.card_counts or []
        ]
        growth_rates = [
            b / a - 1
            for a, b in zip(card_counts, card_counts[1:])
            if a and b is not None
        ]
        means = [mean(values) if values else None for values in (pixels, growth_rates)]
        yield symbol, *[
            _get_company_fact(tables, symbol, column) for column in columns
        ], *means


def option_iv_skew(tables):
    quotes = group_by(sort_by(tables.raw("option_quotes"), "quote_id"), "symbol")
    for symbol, (*_, latest_bar) in tables.stocks.items():
        valid_quotes = [
            q
            for q in quotes.get(symbol, [])
            if q.kind in ("call", "put")
            and positive(q.strike)
            and positive(q.implied_vol)
            if q.expiry >= latest_bar.bar_date
        ]
        if not valid_quotes:
            continue
        expiry, atm_values = min(q.expiry for q in valid_quotes), []
        for kind in ("call", "put"):
            chain = once(
                [q for q in valid_quotes if (q.expiry, q.kind) == (expiry, kind)],
                "strike",
            )
            atm_quote = min(
                chain,
                key=lambda q: (abs(q.strike - latest_bar.close_price), q.strike),
                default=None,
            )
            atm_values += (
                [atm_quote.strike, atm_quote.implied_vol] if atm_quote else [None, None]
            )
        yield symbol, latest_bar.close_price, expiry, *atm_values, (
            None if None in atm_values else atm_values[3] - atm_values[1]
        )


def symbol_risk_profile(tables):
    for symbol, bars in tables.stocks.items():
        if len(prices := closes(bars)) > 2:
            yield symbol, prices[-1] / prices[0] - 1, *compute_performance_ratios(
                prices
            ), *compute_tail_risk(pct_change(prices)[1:])


def correlated_pairs(tables, threshold=0.7):
    for symbol_a, returns_a in tables.stock_returns.items():
        for symbol_b, returns_b in tables.stock_returns.items():
            common_dates = (
                sorted(returns_a.keys() & returns_b.keys())
                if symbol_a < symbol_b
                else []
            )
            x = [returns_a[day] for day in common_dates]
            y = [returns_b[day] for day in common_dates]
            if len(common_dates) >= 60 and deviation(x) and deviation(y):
                if (correlation := np.corrcoef(x, y)[0, 1]) > threshold:
                    yield symbol_a, symbol_b, len(common_dates), correlation


def backtest_positions(positions, returns):
    """Compute the strategy return, cumulative growth and drawdown per row, with positions lagged by one row."""
    strategy_returns = [None] + [
        position * ret for position, ret in zip(positions, returns[1:])
    ]
    return [
        (ret, *point)
        for ret, point in zip(strategy_returns, growth_curve(strategy_returns))
    ]


def trailing_stop_curve(tables):
    for bars in indicators(tables).values():
        signals = [
            -1 if bar.close_price < 0.95 * bar.highest else bar.signal for bar in bars
        ]
        for bar, signal, metrics in zip(
            bars, signals, backtest_positions(signals, [bar.ret for bar in bars])
        ):
            yield *bar.key, 0.95 * bar.highest, signal, *metrics


def stop_take_exposures(rows):
    """Return the per-row exposures and the entry count under the stop-loss and take-profit rules."""
    exposures = [0.1 * row.signal for row in rows[:1]]
    position = 0.0
    entry_price = None
    entry_count = 0
    for row in rows[1:]:
        if not position:
            position = 0.1 * row.signal
            entry_price = row.close_price
            entry_count = entry_count + 1
        elif (
            price_return := (row.close_price - entry_price) / entry_price
        ) <= -0.02 or price_return >= 0.05:
            position = 0.0
        exposures.append(position)
    return exposures, entry_count


def stop_take_backtest(tables):
    for symbol, bars in indicators(tables).items():
        if len(rows := bars[10:]) > 2:
            exposures, entry_count = stop_take_exposures(rows)
            returns, growth, drawdown = zip(
                *backtest_positions(exposures, [row.ret for row in rows])[1:]
            )
            yield symbol, entry_count, growth[-1] - 1, sharpe(returns), min(
                drawdown
            ), *compute_tail_risk(returns)


def whole_share_backtest(tables):
    for bars in indicators(tables).values():
        cash, shares = 100_000.0, 0
        for i, bar in enumerate(bars[-252:]):
            if i and bar.signal == 1 and not shares:
                shares = math.floor(cash / bar.close_price)
                cash -= shares * bar.close_price
            elif bar.signal == -1:
                cash, shares = cash + shares * bar.close_price, 0
            yield *bar.key, bar.signal, shares, cash, cash + shares * bar.close_price


def _bracket_exit(lot, bar):
    if lot.side == "buy":
        stop, target = 0.95 * lot.price, 1.2 * lot.price
        triggers = (
            bar.open_price <= stop,
            bar.open_price >= target,
            bar.low_price <= stop,
            bar.high_price >= target,
        )
    else:
        stop, target = 1.05 * lot.price, 0.8 * lot.price
        triggers = (
            bar.open_price >= stop,
            bar.open_price <= target,
            bar.high_price >= stop,
            bar.low_price <= target,
        )
    exits = (
        (bar.open_price, "stop"),
        (bar.open_price, "target"),
        (stop, "stop"),
        (target, "target"),
    )
    return next((fill for triggered, fill in zip(triggers, exits) if triggered), None)


def sentiment_bracket_backtest(tables):
    signals = {row[:2]: row[-1] for row in news.headline_window_sentiment(tables)}
    for symbol, bars in tables.stocks.items():
        cash, lots = 100_000.0, []
        for bar in bars:
            signal = signals[symbol, bar.bar_date]
            price = bar.open_price
            if signal and cash > price:
                units = signal * round(0.5 * cash / price)
                side = "buy" if signal > 0 else "sell"
                for lot in lots:
                    if not lot.exit and lot.side != side:
                        lot.exit, cash = (
                            bar.bar_date,
                            price,
                            "flip",
                        ), cash + lot.units * price
                lots.append(
                    SimpleNamespace(
                        day=bar.bar_date, side=side, units=units, price=price, exit=None
                    )
                )
                cash -= units * price
            for lot in lots:
                if (
                    not lot.exit
                    and lot.day < bar.bar_date
                    and (fill := _bracket_exit(lot, bar))
                ):
                    lot.exit, cash = (bar.bar_date, *fill), cash + lot.units * fill[0]
        for lot in lots:
            yield symbol, lot.day, lot.side, abs(lot.units), lot.price, *(
                lot.exit or (None, None, "open")
            )


def sma_commission_backtest(tables):
    for symbol, bars in tables.stocks.items():
        final_equity, trades = markets.simulate_fills(
            closes(bars), markets.average_signals(closes(bars)), 1e6, 0.001
        )
        yield symbol, len(trades), sum(
            0.001 * trade[3] for trade in trades
        ), final_equity, final_equity / 1e6 - 1


def regime_portfolio_backtest(tables):
    signals = {row[:2]: row[-1] for row in regime_rule_signals(tables)}
    for portfolio in (
        p
        for p in tables.raw("portfolios")
        if finite(p.initial_capital) and p.initial_capital > 0
    ):
        bars = [
            bar
            for symbol in dict.fromkeys(portfolio.symbols)
            for bar in tables.stocks.get(symbol, [])
        ]
        cash, shares, prices = (
            portfolio.initial_capital,
            dict.fromkeys(portfolio.symbols, 0),
            {},
        )
        for date in sorted(
            {
                bar.bar_date
                for bar in bars
                if portfolio.start_date <= bar.bar_date <= portfolio.end_date
            }
        ):
            trade_count = 0
            for bar in (bar for bar in bars if bar.bar_date == date):
                signal, prices[bar.symbol] = (
                    signals.get((bar.symbol, date), 0),
                    bar.close_price,
                )
                buy_quantity = math.floor(cash * 0.1 / bar.close_price)
                share_delta = (
                    buy_quantity
                    if signal > 0
                    else -shares[bar.symbol] if signal < 0 else 0
                )
                cash -= share_delta * bar.close_price
                shares[bar.symbol] += share_delta
                trade_count += share_delta != 0
            market_value = sum(
                shares[symbol] * price for symbol, price in prices.items()
            )
            yield portfolio.portfolio_id, date, trade_count, cash, market_value, cash + market_value
