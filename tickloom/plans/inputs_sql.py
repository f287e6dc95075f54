"""DuckDB common table expressions (CTEs) for the cleaned inputs.

The ``*_sql`` modules reimplement jobs in SQL over views named after the input tables. They
serve as an executable specification: the tests compare each job with its reference query.
"""

IS_VALID_BAR = """
    list_bool_and([coalesce(isfinite(p) AND p > 0, false)
                   FOR p IN [open_price, high_price, low_price, close_price]])
    AND isfinite(volume::DOUBLE) AND volume >= 0"""

MARKET_BARS = f"""
market_rows AS (
    SELECT *, epoch_ms(open_ms) AT TIME ZONE 'UTC' AS bar_time FROM candles WHERE {IS_VALID_BAR}
    QUALIFY row_id = max(row_id) OVER (PARTITION BY venue, symbol, open_ms)),
market_bars AS (
    SELECT *, row_number() OVER w - 1 AS n, close_price - lag(close_price) OVER w AS move,
           close_price / lag(close_price) OVER w - 1 AS ret
    FROM market_rows WINDOW w AS (PARTITION BY venue, symbol ORDER BY open_ms))"""

STOCK_BARS = f"""
stock_rows AS (
    SELECT * FROM stock_bars WHERE {IS_VALID_BAR}
    QUALIFY row_id = max(row_id) OVER (PARTITION BY symbol, bar_date)),
bars AS (
    SELECT *, row_number() OVER w - 1 AS n, close_price - lag(close_price) OVER w AS move,
           close_price / lag(close_price) OVER w - 1 AS ret
    FROM stock_rows WINDOW w AS (PARTITION BY symbol ORDER BY bar_date))"""

TICKS = """
priced AS (
    SELECT *, row_number() OVER (PARTITION BY venue, symbol ORDER BY tick_ms, tick_id) AS n
    FROM (SELECT DISTINCT * FROM ticks WHERE isfinite(price) AND price > 0)),
last_prices AS (SELECT venue, symbol, arg_max(price, n) AS last_price FROM priced GROUP BY ALL)"""

BOT_TRADES = """
trades AS (
    SELECT *, if(side = 'buy', position_size, -position_size) AS units,
           traded_at AT TIME ZONE 'UTC' AS utc,
           if(lag(side) OVER w <> side, (lag(price) OVER w - price) * units, 0) AS profit
    FROM bot_trades
    WHERE side IN ('buy', 'sell') AND isfinite(price) AND price > 0
      AND isfinite(position_size) AND position_size > 0
    WINDOW w AS (PARTITION BY account_id, venue, symbol ORDER BY traded_at, trade_id))"""

STOCK_TRADES = """
trades AS (
    SELECT *, if(order_type = 'BUY', quantity, -quantity) AS change,
           (reported_at AT TIME ZONE 'UTC')::DATE AS trade_date
    FROM trade_reports WHERE order_type IN ('BUY', 'SELL') AND quantity > 0)"""


def last(window_size: int, partition_key: str = "symbol") -> str:
    """Return a SQL window spec for the trailing ``window_size`` bars, including the current bar."""
    return f"(PARTITION BY {partition_key} ORDER BY n ROWS {window_size - 1} PRECEDING)"
