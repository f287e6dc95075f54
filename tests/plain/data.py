"""Input tables as Python objects, and numeric helpers shared by the reference implementations."""

import math
from collections import defaultdict
from datetime import datetime, timedelta, timezone
from functools import cached_property
from operator import attrgetter
from types import SimpleNamespace

import numpy as np
import pyarrow.parquet as pq

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
HOUR, DAY = timedelta(hours=1), timedelta(days=1)


def to_records(table):
    return [SimpleNamespace(**row) for row in table.to_pylist()]


def finite(value):
    return value is not None and math.isfinite(value)


def positive(value):
    return finite(value) and value > 0


def group_by(rows, *key_columns):
    groups = defaultdict(list)
    for row in rows:
        groups[attrgetter(*key_columns)(row)].append(row)
    return dict(groups)


def sort_by(rows, *key_columns):
    return sorted(rows, key=attrgetter(*key_columns))


def once(rows, *key_columns):
    return [duplicates[-1] for duplicates in group_by(rows, *key_columns).values()]


def mean(values):
    return math.fsum(values) / len(values)


def deviation(values, ddof=1):
    if len(values) <= ddof:
        return None
    return 0.0 if min(values) == max(values) else float(np.std(values, ddof=ddof))


def safe_divide(numerator, denominator):
    return None if numerator is None or not denominator else numerator / denominator


def is_greater(a, b):
    return (
        a is not None
        and b is not None
        and a > b
        and not math.isclose(a, b, rel_tol=1e-9)
    )


def last(values, row, window_size):
    return values[max(0, row + 1 - window_size) : row + 1]


def rolling(agg_func, values, window_size):
    windows = (last(values, i, window_size) for i in range(len(values)))
    return [
        agg_func(window) if len(window) == window_size and None not in window else None
        for window in windows
    ]


def pct_change(values):
    return [None] + [
        current / previous - 1 for previous, current in zip(values, values[1:])
    ]


def closes(bars):
    return [bar.close_price for bar in bars]


def ohlcv(bar):
    return bar.open_price, bar.high_price, bar.low_price, bar.close_price, bar.volume


def truncate_to_hour(timestamp):
    return timestamp.replace(minute=0, second=0, microsecond=0)


def sharpe(returns, risk_free_rate=0.02):
    return safe_divide(
        math.sqrt(252) * (mean(returns) - risk_free_rate / 252), deviation(returns)
    )


def compute_tail_risk(returns):
    value_at_risk = float(np.percentile(returns, 5))
    tail_cutoff = sorted(returns)[(len(returns) - 1) // 20]
    return value_at_risk, mean([r for r in returns if r <= tail_cutoff])


def growth_curve(returns):
    """Compute cumulative growth and drawdown per period; both are None where the return is None."""
    growth, peak, curve = 1.0, -math.inf, []
    for period_return in returns:
        if period_return is not None:
            growth *= 1 + period_return
            peak = max(peak, growth)
        curve.append(
            (None, None)
            if period_return is None
            else (growth, growth / peak - 1 if peak else None)
        )
    return curve


def compute_performance_ratios(equity_curve):
    """Return the Sharpe ratio, Sortino ratio, maximum drawdown and Calmar ratio of an equity curve."""
    returns = pct_change(equity_curve)[1:]
    downside_deviation = math.sqrt(mean([min(r, 0) ** 2 for r in returns]))
    max_drawdown = float((equity_curve / np.maximum.accumulate(equity_curve)).min()) - 1
    annualised_return = (
        float(np.float64(equity_curve[-1] / equity_curve[0]) ** (252 / len(returns)))
        - 1
    )
    sortino = safe_divide(math.sqrt(252) * mean(returns), downside_deviation)
    return (
        sharpe(returns),
        sortino,
        max_drawdown,
        safe_divide(annualised_return, abs(max_drawdown)),
    )


def is_sound(row):
    return all(map(positive, ohlcv(row)[:4])) and finite(row.volume) and row.volume >= 0


class Tables:
    """Raw and cleaned input tables loaded from a data directory."""

    def __init__(self, data_dir):
        self.folder = str(data_dir)

    def raw(self, table_name):
        return to_records(pq.read_table(f"{self.folder}/{table_name}.parquet"))

    def unsound(self, table_name):
        return [row for row in self.raw(table_name) if not is_sound(row)]

    @cached_property
    def markets(self):
        valid_bars = sort_by(filter(is_sound, self.raw("candles")), "open_ms", "row_id")
        for bar in valid_bars:
            bar.bar_time = EPOCH + timedelta(milliseconds=bar.open_ms)
        return group_by(
            once(valid_bars, "venue", "symbol", "open_ms"), "venue", "symbol"
        )

    @cached_property
    def stocks(self):
        valid_bars = sort_by(
            filter(is_sound, self.raw("stock_bars")), "bar_date", "row_id"
        )
        return group_by(once(valid_bars, "symbol", "bar_date"), "symbol")

    @cached_property
    def stock_returns(self):
        return {
            symbol: dict(
                zip([bar.bar_date for bar in bars[1:]], pct_change(closes(bars))[1:])
            )
            for symbol, bars in self.stocks.items()
        }

    @cached_property
    def ticks(self):
        valid_ticks = [
            tick for tick in once(self.raw("ticks"), "tick_id") if positive(tick.price)
        ]
        for tick in valid_ticks:
            tick.time = EPOCH + timedelta(milliseconds=tick.tick_ms)
            tick.hour, tick.day = truncate_to_hour(tick.time), truncate_to_hour(
                tick.time
            ).replace(hour=0)
        return group_by(sort_by(valid_ticks, "tick_ms", "tick_id"), "venue", "symbol")

    @cached_property
    def bot_trades(self):
        rows = sort_by(self.raw("bot_trades"), "traded_at", "trade_id")
        trades, last_trade_by_key = [], {}
        for trade in rows:
            if (
                trade.side in ("buy", "sell")
                and positive(trade.price)
                and positive(trade.position_size)
            ):
                previous_trade = last_trade_by_key.get(
                    (trade.account_id, trade.venue, trade.symbol), trade
                )
                trade.units = (
                    trade.position_size if trade.side == "buy" else -trade.position_size
                )
                trade.profit = (
                    0.0
                    if previous_trade.side == trade.side
                    else (trade.price - previous_trade.price) * -trade.units
                )
                trade.day, trade.hour = trade.traded_at.date(), truncate_to_hour(
                    trade.traded_at
                )
                last_trade_by_key[trade.account_id, trade.venue, trade.symbol] = trade
                trades.append(trade)
        return trades

    @cached_property
    def stock_trades(self):
        rows = sort_by(self.raw("trade_reports"), "reported_at", "report_id")
        trades = [
            trade
            for trade in rows
            if trade.order_type in ("BUY", "SELL") and trade.quantity > 0
        ]
        for trade in trades:
            trade.day = trade.reported_at.date()
            trade.change = (
                trade.quantity if trade.order_type == "BUY" else -trade.quantity
            )
        return trades

    @cached_property
    def positions(self):
        trades_by_position = group_by(self.stock_trades, "portfolio_id", "symbol")
        return {
            key: sum(trade.change for trade in trades)
            for key, trades in trades_by_position.items()
        }

    @cached_property
    def articles(self):
        rows = once(self.raw("news_articles"), "article_id", "symbol")
        valid_articles = [
            article
            for article in rows
            if article.title is not None or article.description is not None
        ]
        for article in valid_articles:
            article.text = " ".join(
                part
                for part in (article.title, article.description)
                if part is not None
            )
        return valid_articles
