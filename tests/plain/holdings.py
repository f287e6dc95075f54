"""Reference implementations of the portfolio trade, holdings and risk limit jobs."""

import math
from bisect import bisect_right
from collections import Counter
from statistics import NormalDist

import numpy as np

from tests.plain import stocks
from tests.plain.data import (
    DAY,
    deviation,
    safe_divide,
    finite,
    group_by,
    compute_performance_ratios,
    mean,
    positive,
)


def _count_bars_as_of(tables, symbol, day):
    return bisect_right(
        tables.stocks.get(symbol, []), day, key=lambda bar: bar.bar_date
    )


def _get_close_as_of(tables, symbol, day):
    count = _count_bars_as_of(tables, symbol, day)
    return tables.stocks[symbol][count - 1].close_price if count else None


def _exceeds(a, b):
    return a is not None and b is not None and a > b


def position_history(tables):
    shares, costs = Counter(), Counter()
    for t in tables.stock_trades:
        key = (t.portfolio_id, t.symbol)
        close = _get_close_as_of(tables, t.symbol, t.day)
        cost = close and 0.001 * t.quantity * close
        shares[key] += t.change
        costs[key] += cost or 0
        yield t.report_id, *key, shares[key], cost, costs[key]


def daily_mark_to_market(tables):
    calendar = sorted({bar.bar_date for bars in tables.stocks.values() for bar in bars})
    trades = group_by(tables.stock_trades, "portfolio_id")
    for p in tables.raw("portfolios"):
        pending_trades, cash, shares = (
            list(trades.get(p.portfolio_id, [])),
            p.initial_capital,
            Counter(),
        )
        for day in calendar:
            while pending_trades and pending_trades[0].day <= day:
                t = pending_trades.pop(0)
                price = (
                    t.price
                    if positive(t.price)
                    else _get_close_as_of(tables, t.symbol, t.day) or 0
                )
                cash -= t.change * price
                shares[t.symbol] += t.change
            if shares:
                market_value = sum(
                    n * (_get_close_as_of(tables, symbol, day) or 0)
                    for symbol, n in shares.items()
                )
                yield p.portfolio_id, day, cash, market_value, cash + market_value


def market_impact(tables):
    symbol_stats = {
        symbol: (
            mean([bar.volume for bar in bars]),
            deviation(list(tables.stock_returns[symbol].values())),
        )
        for symbol, bars in tables.stocks.items()
    }
    for t in tables.stock_trades:
        volume, volatility = symbol_stats.get(t.symbol, (None, None))
        impact = (
            0.1 * volatility * math.sqrt(t.quantity / volume)
            if volume and volatility is not None
            else None
        )
        adjusted_quantity = None if impact is None else t.quantity * (1 - impact)
        yield t.report_id, t.symbol, volume, volatility, impact, adjusted_quantity


def delta_hedge(tables):
    implied_vols = {
        r[0]: (r[4] + r[6]) / 2
        for r in stocks.option_iv_skew(tables)
        if r[7] is not None
    }
    for (portfolio, symbol), shares in tables.positions.items():
        if shares:
            sigma, years = implied_vols.get(symbol), 30 / 365
            delta = sigma and NormalDist().cdf(
                (0.02 + sigma * sigma / 2) * years / (sigma * math.sqrt(years))
            )
            yield portfolio, symbol, shares, sigma, delta, sigma and -shares / (
                100 * delta
            )


class PortfolioSnapshot:
    """A portfolio's holdings valued at the latest closing prices."""

    def __init__(self, tables, config):
        self.tables = tables
        self.config = config
        self.id = config.portfolio_id
        positions = {
            symbol: n
            for (portfolio, symbol), n in tables.positions.items()
            if portfolio == self.id
        }
        self.shares = {
            symbol: n
            for symbol, n in positions.items()
            if n and symbol in tables.stocks
        }
        self.last = {
            symbol: stocks.indicators(tables)[symbol][-1] for symbol in self.shares
        }
        self.value = sum(map(self.worth, self.shares))
        growth = safe_divide(self.value, config.initial_capital)
        self.total_return = None if growth is None else growth - 1

    def worth(self, symbol):
        return self.shares[symbol] * self.last[symbol].close_price

    def var(self):
        returns = {symbol: self.tables.stock_returns[symbol] for symbol in self.shares}
        dates = set.intersection(*map(set, returns.values()))
        if not dates or self.value <= 0:
            return None
        daily_returns = [
            sum(r[day] * self.worth(s) / self.value for s, r in returns.items())
            for day in dates
        ]
        return -float(np.percentile(daily_returns, 5))


def _build_snapshots(tables):
    return [
        snapshot
        for config in tables.raw("portfolios")
        if (snapshot := PortfolioSnapshot(tables, config)).shares
    ]


def holdings_performance(tables):
    for snapshot in _build_snapshots(tables):
        values = [
            {b.bar_date: n * b.close_price for b in tables.stocks[s]}
            for s, n in snapshot.shares.items()
        ]
        equity = [
            sum(v[day] for v in values)
            for day in sorted(set.intersection(*map(set, values)))
        ]
        if equity:
            growth = safe_divide(equity[-1], snapshot.config.initial_capital)
            ratios = (
                compute_performance_ratios(equity)
                if len(equity) > 2 and min(equity) > 0
                else [None] * 4
            )
            yield snapshot.id, None if growth is None else growth - 1, *ratios


def risk_alerts(tables):
    for snapshot in _build_snapshots(tables):
        if _exceeds(-0.1, snapshot.total_return):
            yield snapshot.id, "drawdown", "", snapshot.total_return, f"{snapshot.total_return:.2%}"
        if _exceeds(var := snapshot.var(), snapshot.config.max_var):
            yield snapshot.id, "var", "", var, f"{var:.4f}"
        if (liquidity := sum(bar.volume for bar in snapshot.last.values())) < 1e6:
            yield snapshot.id, "liquidity", "", liquidity, f"{liquidity:,}"
        for symbol, bar in snapshot.last.items():
            if bar.volume < 1e6:
                yield snapshot.id, "volume", symbol, bar.volume, f"{bar.volume:,}"
            if _exceeds(bar.volatility, 0.03):
                yield snapshot.id, "volatility", symbol, bar.volatility, f"{bar.volatility:.2%}"


def stream_risk_monitor(tables):
    for snapshot in _build_snapshots(tables):
        max_weight = (
            max(snapshot.worth(s) / snapshot.value for s in snapshot.shares)
            if snapshot.value
            else None
        )
        var, cfg = snapshot.var(), snapshot.config
        checks = (
            (cfg.max_drawdown, snapshot.total_return),
            (max_weight, cfg.max_position_ratio),
            (var, cfg.max_var),
        )
        yield snapshot.id, snapshot.value, snapshot.total_return, max_weight, var, *[
            _exceeds(*c) for c in checks
        ]


def risk_limit_reductions(tables):
    for snapshot in _build_snapshots(tables):
        rows, limits = {
            symbol: [n] for symbol, n in snapshot.shares.items()
        }, snapshot.config

        def halve(breached_symbols):
            for symbol in rows:
                rows[symbol].append(
                    max(snapshot.shares[symbol], 0) // 2
                    if symbol in breached_symbols
                    else 0
                )
                snapshot.shares[symbol] -= rows[symbol][-1]

        halve(rows if _exceeds(limits.max_drawdown, snapshot.total_return) else [])
        halve(
            [
                s
                for s in rows
                if _exceeds(
                    safe_divide(snapshot.worth(s), snapshot.value),
                    limits.max_position_ratio,
                )
            ]
        )
        halve(rows if _exceeds(snapshot.var(), limits.max_var) else [])
        yield from (
            (snapshot.id, symbol, *row, snapshot.shares[symbol])
            for symbol, row in rows.items()
        )


def regime_order_execution(tables):
    for p in tables.raw("portfolios"):
        value = PortfolioSnapshot(tables, p).value
        for symbol in set(p.symbols):
            for bar in stocks.indicators(tables).get(symbol, [])[33:][-1:]:
                shares = tables.positions.get((p.portfolio_id, symbol), 0)
                order = ("HOLD", 0)
                size = safe_divide(
                    value * p.risk_per_trade, bar.volatility * bar.close_price
                )
                size = min(int(size), p.max_position_size) if finite(size) else 0
                if bar.strict > 0 and shares == 0 and size > 0:
                    order = "BUY", size
                elif bar.strict < 0 and shares > 0:
                    order = "SELL", shares
                yield p.portfolio_id, symbol, bar.strict, bar.close_price, shares, value, *order


def compliance_report(tables):
    limits = {p.portfolio_id: p.max_position_size for p in tables.raw("portfolios")}
    for (portfolio, symbol), trades in group_by(
        tables.stock_trades, "portfolio_id", "symbol"
    ).items():
        findings = set()
        if abs(tables.positions[portfolio, symbol]) > limits.get(portfolio, math.inf):
            findings.add(("position_limit", trades[-1].day))
        for i in [i for i, t in enumerate(trades) if t.change < 0][-1:]:
            bars_at_sale = _count_bars_as_of(tables, symbol, trades[i].day)
            if any(
                _count_bars_as_of(tables, symbol, t.day) - bars_at_sale < 30
                for t in trades[i + 1 :]
            ):
                findings.add(("wash_sale", trades[i].day))
        buy_dates, sell_dates = (
            {t.day for t in trades if t.change * sign > 0} for sign in (1, -1)
        )
        for bar in stocks.indicators(tables).get(symbol, []):
            day = bar.bar_date
            if bar.unusual and buy_dates & {day + n * DAY for n in range(6)}:
                findings.add(("unusual_volume", day))
            if (
                abs(bar.ret or 0) > 0.1
                and sell_dates & {day - DAY, day}
                and buy_dates & {day, day + DAY}
            ):
                findings.add(("pump_and_dump", day))
        yield from (
            (portfolio, symbol, *f) for f in findings or [("clean", trades[-1].day)]
        )


def stream_trade_report(tables):
    for key, trades in group_by(tables.stock_trades, "portfolio_id", "symbol").items():
        notional = sum(t.quantity * t.price for t in trades if finite(t.price))
        yield *key, len(trades), tables.positions[key], notional, trades[-1].reported_at
