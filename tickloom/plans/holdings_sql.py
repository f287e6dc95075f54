"""DuckDB SQL equivalents of jobs in ``holdings``."""

from tickloom.plans.inputs_sql import STOCK_BARS, STOCK_TRADES

_TRADES_WITH_CLOSE = f"""{STOCK_BARS}, {STOCK_TRADES},
closed AS (
    SELECT t.*, close_price
    FROM trades t ASOF LEFT JOIN bars b ON t.symbol = b.symbol AND trade_date >= bar_date)"""

POSITION_HISTORY = f"""
WITH {_TRADES_WITH_CLOSE}
SELECT report_id, portfolio_id, symbol, (sum(change) OVER w)::BIGINT AS shares,
       close_price * quantity * 0.001 AS cost, sum(coalesce(cost, 0)) OVER w AS total_cost
FROM closed WINDOW w AS (PARTITION BY portfolio_id, symbol ORDER BY reported_at, report_id)"""

DAILY_MARK_TO_MARKET = f"""
WITH {_TRADES_WITH_CLOSE},
held AS (
    SELECT portfolio_id, symbol, bar_date, sum(change) AS shares,
           sum(change * if(isfinite(price) AND price > 0, price, coalesce(close_price, 0))) AS paid
    FROM closed JOIN (SELECT DISTINCT bar_date FROM bars) ON bar_date >= trade_date GROUP BY ALL),
valued AS (
    SELECT h.*, shares * coalesce(close_price, 0) AS worth
    FROM held h ASOF LEFT JOIN bars b ON h.symbol = b.symbol AND h.bar_date >= b.bar_date)
SELECT portfolio_id, bar_date, initial_capital - sum(paid) AS cash, sum(worth) AS holdings_value,
       cash + holdings_value AS equity
FROM valued JOIN portfolios USING (portfolio_id) GROUP BY portfolio_id, bar_date, initial_capital"""

MARKET_IMPACT = f"""
WITH {STOCK_BARS}, {STOCK_TRADES},
liquidity AS (
    SELECT symbol, avg(volume) AS average_volume, stddev_samp(ret) AS volatility
    FROM bars GROUP BY ALL)
SELECT report_id, symbol, average_volume, volatility,
       0.1 * volatility * sqrt(quantity / nullif(average_volume, 0)) AS impact,
       quantity * (1 - impact) AS adjusted_quantity
FROM trades LEFT JOIN liquidity USING (symbol)"""
