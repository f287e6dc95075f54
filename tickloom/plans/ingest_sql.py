"""DuckDB SQL reference queries for the ``ingest`` jobs."""

from tickloom.plans.inputs_sql import MARKET_BARS, TICKS

CANDLE_MERGE = f"""
WITH {MARKET_BARS}
SELECT venue, symbol, bar_time, row_id, open_price, high_price, low_price, close_price, volume
FROM market_bars"""

CANDLE_HISTORY_BACKFILL = f"""
WITH {MARKET_BARS}
SELECT venue, symbol, count(*) AS bar_count, min(bar_time) AS first_time,
       max(bar_time) AS last_time, arg_max(close_price, n) AS last_close,
       sum(volume) AS total_volume
FROM market_bars WHERE bar_time >= TIMESTAMPTZ '2022-01-01 00:00:00+00' GROUP BY ALL"""

BARS_FROM_TICKS = f"""
WITH {TICKS},
placed AS (
    SELECT *, '1h' AS timeframe, date_trunc('hour', epoch_ms(tick_ms)) AS start FROM priced
    UNION ALL
    SELECT *, '1d', date_trunc('day', epoch_ms(tick_ms)) FROM priced)
SELECT venue, symbol, timeframe, start AT TIME ZONE 'UTC' AS bar_time,
       arg_min(price, n) AS open_price, max(price) AS high_price, min(price) AS low_price,
       arg_max(price, n) AS close_price,
       sum(if(isfinite(amount) AND amount > 0, amount, 0)) AS volume, count(*) AS tick_count
FROM placed GROUP BY ALL"""
