"""DuckDB SQL reference queries for the ``markets`` jobs."""

from tickloom.plans.inputs_sql import MARKET_BARS, TICKS, last

_MARKET_KEY = "venue, symbol"

MARKET_STATUS_SNAPSHOT = f"""
WITH {MARKET_BARS}, {TICKS},
recent AS (
    SELECT venue, symbol, list_reverse(arg_max(close_price, n, 24)) AS closes,
           max(bar_time) AS last_bar_time
    FROM market_bars GROUP BY ALL)
SELECT venue, symbol, split_part(symbol, '/', 1) AS base_asset,
       coalesce(closes, []) AS price_history, last_bar_time, closes[-1] AS last_close, last_price
FROM recent FULL JOIN last_prices USING (venue, symbol)"""

RULE_SIGNALS = f"""{MARKET_BARS},
measured AS (
    SELECT *,
           avg(close_price) OVER {last(20, _MARKET_KEY)} * (1 - 1e-9)
               > avg(close_price) OVER {last(50, _MARKET_KEY)} AS leads,
           if(n >= 13, 100 * sum(greatest(move, 0)) OVER w / nullif(sum(abs(move)) OVER w, 0), NULL)
               AS rsi
    FROM market_bars WINDOW w AS {last(14, _MARKET_KEY)}),
signals AS (
    SELECT *,
           if(n >= 49, leads::INT - lag(leads::INT) OVER w, 0) AS ma_signal,
           if(n >= 49 AND leads, 1, -1) AS trend_signal,
           CASE WHEN rsi * (1 - 1e-9) > 70 THEN -1 WHEN rsi < 30 * (1 - 1e-9) THEN 1 ELSE 0 END
               AS rsi_signal
    FROM measured WINDOW w AS (PARTITION BY {_MARKET_KEY} ORDER BY n))"""

STRATEGY_SIGNALS = f"""
WITH {RULE_SIGNALS}
SELECT venue, symbol, bar_time, ma_signal, trend_signal, rsi, rsi_signal FROM signals"""

ADAPTIVE_STRATEGY_SELECTION = f"""
WITH {RULE_SIGNALS}
SELECT venue, symbol, bar_time,
       if(n >= 30, avg(ma_signal * ret) OVER w, NULL) AS ma_score,
       if(n >= 30, avg(rsi_signal * ret) OVER w, NULL) AS rsi_score,
       if(rsi_score - ma_score > 1e-12, 'RSI', 'MA') AS chosen,
       if(chosen = 'RSI', rsi_signal, ma_signal) AS signal
FROM signals WINDOW w AS {last(30, _MARKET_KEY)}"""
