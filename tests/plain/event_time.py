"""Row-by-row reference implementations of the event-time streaming jobs."""

import math
from collections import Counter, defaultdict
from datetime import date, datetime, time, timedelta, timezone
from itertools import chain

from tests.plain import stocks
from tests.plain.data import (
    DAY,
    EPOCH,
    HOUR,
    Tables,
    finite,
    group_by,
    is_sound,
    ohlcv,
    once,
    sort_by,
    positive,
)


def stream_closed_bars(tables, period=HOUR, watermark_delay=HOUR):
    max_event_time = datetime.min.replace(tzinfo=timezone.utc)
    bars = defaultdict(lambda: ([], []))
    for tick in sort_by(chain(*tables.ticks.values()), "tick_id"):
        start = tick.time - (tick.time - EPOCH) % period
        bars[tick.venue, tick.symbol, start][
            max_event_time >= start + period + watermark_delay
        ].append(tick)
        max_event_time = max(max_event_time, tick.time)
    for key, (on_time, late) in bars.items():
        prices = [tick.price for tick in sort_by(on_time, "tick_ms", "tick_id")]
        ohlc = (
            (prices[0], max(prices), min(prices), prices[-1]) if prices else [None] * 4
        )
        volume = math.fsum(tick.amount for tick in on_time if positive(tick.amount))
        yield *key, *ohlc, volume, len(on_time), len(late), max_event_time >= key[
            2
        ] + period + watermark_delay


def stream_poll_dedup(tables):
    for (venue, symbol, open_ms), rows in group_by(
        tables.raw("candles"), "venue", "symbol", "open_ms"
    ).items():
        open_time, status_counts, seen = (
            EPOCH + timedelta(milliseconds=open_ms),
            Counter(),
            set(),
        )
        for row in rows:
            if not is_sound(row) or row.fetched_at - open_time > 50 * HOUR:
                status_counts["late" if is_sound(row) else "unsound"] += 1
            else:
                status_counts["repeat" if ohlcv(row) in seen else "passed"] += 1
                seen.add(ohlcv(row))
        counts = [
            status_counts[status] for status in ("unsound", "late", "repeat", "passed")
        ]
        yield venue, symbol, open_time, *counts, sorted(values[3] for values in seen)


def _get_valid_bars_in_fetch_order(tables):
    return sort_by(
        filter(is_sound, tables.raw("stock_bars")), "fetched_at", "bar_date", "row_id"
    )


def stream_regime_signals(tables):
    stream_tables = Tables(tables.folder)
    stream_tables.stocks = defaultdict(list)
    for symbol, rows in group_by(
        _get_valid_bars_in_fetch_order(tables), "symbol"
    ).items():
        accepted_bars = stream_tables.stocks[symbol]
        for arrival_index, row in enumerate(rows):
            if not accepted_bars or row.bar_date > accepted_bars[-1].bar_date:
                row.stale_count = arrival_index - len(accepted_bars)
                accepted_bars.append(row)
    for d in stocks.days(stream_tables, 33):
        features = (
            d.close_price,
            d.volatility,
            d.rsi,
            d.macd,
            d.atr,
            d.adx,
            d.obv,
            d.mfi,
            d.squeeze_rank,
        )
        yield *d.key, d.row_id, *features, d.regime, d.strict, d.stale_count


def stream_bar_headlines(tables):
    max_bar_date, is_late = date.min, {}
    for row in _get_valid_bars_in_fetch_order(tables):
        is_late.setdefault((row.symbol, row.bar_date), max_bar_date > row.bar_date)
        max_bar_date = max(max_bar_date, row.bar_date)
    articles = once(tables.raw("news_articles"), "article_id", "symbol")
    scored = [
        a
        for a in articles
        if a.published_at and a.scores and all(map(finite, a.scores.values()))
    ]
    max_time = datetime.min.replace(tzinfo=timezone.utc)
    for headline in sort_by(scored, "article_id", "published_at"):
        headline.is_late, max_time = max_time > headline.published_at + HOUR, max(
            max_time, headline.published_at
        )
    headlines = group_by(scored, "symbol")
    for (symbol, day), bar_is_late in is_late.items():
        midnight = datetime.combine(day, time(), timezone.utc)
        window = [
            a
            for a in headlines.get(symbol, [])
            if midnight - 3 * DAY <= a.published_at <= midnight
        ]
        matched_ids = sorted(
            a.article_id for a in window if not (bar_is_late or a.is_late)
        )
        yield symbol, day, bar_is_late, matched_ids, len(window) - len(matched_ids)


def stream_trade_bursts(tables):
    for account, trades in group_by(tables.bot_trades, "account_id").items():
        sessions = []
        for trade in trades:
            if not sessions or trade.traded_at - sessions[-1][-1].traded_at > HOUR:
                sessions.append([])
            sessions[-1].append(trade)
        for session in sessions:
            counts = (
                len(session),
                sum(t.side == "buy" for t in session),
                len(group_by(session, "venue", "symbol")),
            )
            notional = math.fsum(t.price * t.position_size for t in session)
            yield account, session[0].traded_at, session[
                -1
            ].traded_at, *counts, notional


def stream_breaker_alerts(tables, cooldown=HOUR, watermark_delay=50 * HOUR):
    max_event_time = datetime.min.replace(tzinfo=timezone.utc)
    market_closes = defaultdict(lambda: defaultdict(set))
    for row in sort_by(
        filter(is_sound, tables.raw("candles")), "fetched_at", "open_ms", "row_id"
    ):
        end = EPOCH + timedelta(milliseconds=row.open_ms) + HOUR
        if end <= row.fetched_at and max_event_time <= end + watermark_delay:
            market_closes[row.venue, row.symbol][end].add(row.close_price)
            max_event_time = max(max_event_time, end)
    for key, trades in group_by(
        tables.bot_trades, "account_id", "venue", "symbol"
    ).items():
        pauses = []
        for end, closes in sorted(
            item
            for item in market_closes[key[1:]].items()
            if item[0] >= trades[0].traded_at
        ):
            price = [trade.price for trade in trades if trade.traded_at <= end][-1]
            if (
                price_move := max(abs(close - price) / price for close in closes)
            ) > 0.1:
                if not pauses or end > pauses[-1][-1][0] + cooldown:
                    pauses.append([])
                pauses[-1].append((end, price_move))
        for breaches in pauses:
            times, price_moves = zip(*breaches)
            if max_event_time > times[0] + watermark_delay:
                yield *key, "pause", times[0], times[0], 1, price_moves[0]
            if max_event_time > times[-1] + cooldown + watermark_delay:
                yield *key, "resume", times[-1] + cooldown, times[0], len(times), max(
                    price_moves
                )
