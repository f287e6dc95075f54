"""DuckDB SQL equivalents of jobs in ``accounts``."""

from tickloom.plans.inputs_sql import BOT_TRADES, TICKS

TRADE_PERFORMANCE = f"""
WITH {BOT_TRADES}
SELECT account_id, count(profit) AS trade_count, coalesce(sum(profit), 0) AS total_profit,
       coalesce(avg((profit > 0)::INT), 0) AS win_rate
FROM (SELECT DISTINCT account_id FROM bot_trades) LEFT JOIN trades USING (account_id)
GROUP BY ALL"""

TRADE_EXIT_SCAN = f"""
WITH {BOT_TRADES}, {TICKS},
guarded AS (
    SELECT *,
           if(isfinite(stop_loss), stop_loss, price * if(side = 'buy', 0.99, 1.01)) AS stop_price,
           price + 2 * (price - stop_price) AS target_price
    FROM trades),
exits AS (
    SELECT trade_id, epoch_ms(tick_ms) AT TIME ZONE 'UTC' AS exit_time, p.price AS exit_price,
           CASE WHEN sign(units) * (p.price - stop_price) <= 0 THEN 'stop'
                WHEN sign(units) * (p.price - target_price) >= 0 THEN 'target' END AS reached
    FROM guarded JOIN priced p USING (venue, symbol)
    WHERE tick_ms * 1000 > epoch_us(traded_at) AND reached IS NOT NULL
    QUALIFY n = min(n) OVER (PARTITION BY trade_id))
SELECT trade_id, stop_price, target_price, coalesce(reached, 'open') AS outcome, exit_time,
       exit_price
FROM guarded LEFT JOIN exits USING (trade_id)"""

VENUE_VALUE_ROLLUP = f"""
WITH {BOT_TRADES}, {TICKS},
held AS (SELECT account_id, venue, symbol, sum(units) AS units FROM trades GROUP BY ALL)
SELECT account_id,
       CASE grouping(venue, symbol) WHEN 0 THEN 'market' WHEN 1 THEN 'venue' ELSE 'account' END
           AS scope,
       coalesce(venue, '') AS venue, coalesce(symbol, '') AS symbol,
       coalesce(sum(units * last_price), 0) AS total_value, count(*) AS market_count,
       count(*) - count(last_price) AS unpriced_count
FROM held LEFT JOIN last_prices USING (venue, symbol)
GROUP BY account_id, ROLLUP (venue, symbol)"""
