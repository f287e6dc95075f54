"""DuckDB reference queries for the streaming jobs' output tables once all input has arrived."""

from tickloom.plans.ingest_sql import BARS_FROM_TICKS
from tickloom.plans.inputs_sql import (
    BOT_TRADES,
    MARKET_BARS,
    STOCK_BARS,
    STOCK_TRADES,
    last,
)
from tickloom.plans.markets_sql import RULE_SIGNALS
from tickloom.plans.news_sql import HEADLINE_WINDOW_SENTIMENT

STREAM_HOURLY_BARS = (
    f"SELECT * EXCLUDE (timeframe) FROM ({BARS_FROM_TICKS}) WHERE timeframe = '1h'"
)

STREAM_CANDLE_CACHE = f"""
WITH {MARKET_BARS}
SELECT venue, symbol, bar_time, (max(n) OVER (PARTITION BY venue, symbol) - n)::INT AS age, row_id,
       open_price, high_price, low_price, close_price, volume
FROM market_bars QUALIFY age < 100"""

STREAM_STRATEGY_SIGNALS = f"""
WITH {RULE_SIGNALS}
SELECT venue, symbol, bar_time, strategy, if(signal > 0, 'buy', 'sell') AS side,
       close_price AS price, close_price * if(signal > 0, 0.98, 1.02) AS stop_loss
FROM (UNPIVOT signals ON ma_signal AS MA, rsi_signal AS RSI INTO NAME strategy VALUE signal)
WHERE signal <> 0"""

STREAM_VOLATILITY_ALERTS = f"""
WITH {MARKET_BARS},
measured AS (
    SELECT venue, symbol, bar_time,
           (max(close_price) OVER w - min(close_price) OVER w) / avg(close_price) OVER w AS "range",
           stddev_samp(ret) OVER {last(99, "venue, symbol")} AS "returns"
    FROM market_bars WINDOW w AS {last(24, "venue, symbol")})
SELECT * FROM (UNPIVOT measured ON "range", "returns" INTO NAME kind VALUE measure)
WHERE measure > 0.05"""

STREAM_ORDER_SCREENING = """
SELECT DISTINCT order_id, account_id, venue, symbol, side, amount,
       CASE WHEN (lower(side) IN ('buy', 'sell')) IS NOT TRUE THEN 'bad_side'
            WHEN (isfinite(amount) AND amount > 0) IS NOT TRUE THEN 'bad_amount'
            WHEN (isfinite(price) AND price > 0) IS NOT TRUE THEN 'bad_price'
            WHEN amount > 1000 THEN 'large' END AS finding
FROM paper_orders WHERE finding IS NOT NULL"""

STREAM_DAILY_LOSS = f"""
WITH {BOT_TRADES},
running AS (
    SELECT *, sum(least(profit, 0)) OVER (
        PARTITION BY account_id, utc::DATE ORDER BY traded_at, trade_id) AS lost
    FROM trades)
SELECT account_id, utc::DATE AS trade_date, count(*) AS trade_count, sum(least(profit, 0)) AS loss,
       loss < -500 AS limit_hit, min(traded_at) FILTER (lost < -500) AS hit_at
FROM running GROUP BY account_id, trade_date"""

STREAM_PERFORMANCE_UPDATES = f"""
WITH {BOT_TRADES}
SELECT DISTINCT ON (account_id, hour_start)
       account_id, date_trunc('hour', utc) AT TIME ZONE 'UTC' AS hour_start,
       count(*) OVER w AS trade_count, sum(profit) OVER w AS total_profit,
       avg((profit > 0)::INT) OVER w AS win_rate
FROM trades WINDOW w AS (PARTITION BY account_id ORDER BY date_trunc('hour', utc))"""

STREAM_NEWS_SIGNALS = f"""
WITH {STOCK_BARS}
SELECT symbol, bar_date, headline_count, probability, if(signal > 0, 'buy', 'sell') AS side,
       round_even(50000 / open_price, 0) AS quantity,
       open_price * if(signal > 0, 1.2, 0.8) AS take_profit,
       open_price * if(signal > 0, 0.95, 1.05) AS stop_loss
FROM ({HEADLINE_WINDOW_SENTIMENT}) JOIN bars USING (symbol, bar_date) WHERE signal <> 0"""

STREAM_TRADE_REPORT = f"""
WITH {STOCK_TRADES}
SELECT portfolio_id, symbol, count(*) AS line_count, sum(change)::BIGINT AS shares,
       sum(if(isfinite(price), quantity * price, 0)) AS traded_value,
       max(reported_at) AS last_reported_at
FROM trades GROUP BY ALL"""
