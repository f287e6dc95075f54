"""DuckDB SQL equivalents of the parameter searches in ``backtests``, using one row per market, candidate and bar."""

from tickloom.functions.splits import SEED
from tickloom.plans.backtests import SEARCH_BOUNDS
from tickloom.plans.inputs_sql import MARKET_BARS

_BACKTEST_BARS = f"""
{MARKET_BARS},
kept AS (
    SELECT venue, symbol, close_price, row_number() OVER w - 1 AS n,
           coalesce(close_price - lag(close_price) OVER w, 0) AS move, close_price / lag(close_price) OVER w - 1 AS ret
    FROM market_rows
    WHERE bar_time BETWEEN TIMESTAMPTZ '2022-01-01 00:00:00+00' AND TIMESTAMPTZ '2023-01-01 00:00:00+00'
    WINDOW w AS (PARTITION BY venue, symbol ORDER BY open_ms))"""

_TRIAL_WINDOW = "PARTITION BY venue, symbol, strategy, candidate ORDER BY n"

_RESULTS = f"""
holdings AS (
    SELECT *, coalesce(last_value(nullif(signal, 0) IGNORE NULLS) OVER ({_TRIAL_WINDOW}) > 0, false) AS holding FROM signals),
steps AS (
    SELECT *, lag(holding, 1, false) OVER ({_TRIAL_WINDOW}) AS held, close_price / lag(close_price) OVER ({_TRIAL_WINDOW}) AS ratio
    FROM holdings),
results AS (
    SELECT venue, symbol, strategy, candidate, 100 * (product(if(held, ratio, 1)) - 1) AS return_pct,
           count(*) FILTER (held <> holding) AS trade_count
    FROM steps GROUP BY ALL)"""


def _above(left: str, right: str) -> str:
    return f"coalesce({left} - {right} > 1e-9 * greatest(abs({left}), abs({right})), false)::INT"


_CANDIDATES = ", ".join(
    f"('{name}', {candidate_id}, {list(params.values())})"
    for name, bounds in SEARCH_BOUNDS.items()
    for candidate_id, params in enumerate(bounds.sample(1000, SEED))
)

STRATEGY_BOUNDS_SEARCH = f"""
WITH {_BACKTEST_BARS},
candidates (strategy, candidate, p) AS (VALUES {_CANDIDATES}),
measures AS (
    SELECT dense_rank() OVER (ORDER BY venue, symbol, n)::INT AS bar, n::INT AS n, length::INT AS length,
           avg(close_price) OVER w AS mean,
           avg(close_price) OVER (series ROWS BETWEEN length PRECEDING AND 1 PRECEDING) AS earlier,
           if(n >= length - 1, 100 * sum(greatest(move, 0)) OVER w / nullif(sum(abs(move)) OVER w, 0), NULL) AS rsi
    FROM kept, range(1, 201) lengths (length)
    WINDOW series AS (PARTITION BY venue, symbol, length ORDER BY n), w AS (series ROWS length - 1 PRECEDING)),
settings AS (SELECT strategy, candidate, p[1] AS x, p[2] AS y, p[3] AS z FROM candidates),
crossings AS (
    SELECT candidate, bar,
           (a.n >= x)::INT * {_above("a.mean", "b.mean")}
           - (a.n > x)::INT * {_above("a.earlier", "b.earlier")} AS signal
    FROM (SELECT candidate, x, y FROM settings WHERE strategy = 'MA')
    JOIN measures a ON a.length = x JOIN (SELECT bar, length AS y, mean, earlier FROM measures) b USING (bar, y)
    WHERE a.n >= y - 1 AND signal <> 0),
extremes AS (
    SELECT candidate, bar, {_above("z", "rsi")} - {_above("rsi", "y")} AS signal
    FROM (SELECT candidate, x, y, z FROM settings WHERE strategy = 'RSI') JOIN measures ON length = x
    WHERE signal <> 0),
numbered AS (
    SELECT *, dense_rank() OVER (ORDER BY venue, symbol, n) AS bar, max(n) OVER (PARTITION BY venue, symbol) AS last_n
    FROM kept),
signals AS (
    SELECT venue, symbol, strategy, candidate, n, close_price, signal
    FROM (SELECT 'MA' AS strategy, * FROM crossings UNION ALL SELECT 'RSI', * FROM extremes) JOIN numbered USING (bar)
    UNION ALL
    SELECT venue, symbol, strategy, candidate, n + 1, close_price, 0 FROM numbered, candidates WHERE n = last_n),
{_RESULTS}
SELECT strategy, candidate, p AS parameters, count(venue) AS market_count, avg(return_pct) AS mean_return_pct,
       coalesce(sum(trade_count), 0)::BIGINT AS trade_count,
       row_number() OVER (PARTITION BY strategy ORDER BY round(avg(return_pct), 10) DESC, candidate) = 1 AS is_best
FROM candidates LEFT JOIN results USING (strategy, candidate) GROUP BY strategy, candidate, p"""

MARKET_GRID_SEARCH = f"""
WITH {_BACKTEST_BARS},
profiles AS (SELECT venue, symbol, count(*) AS bar_count, quantile_disc(abs(ret), 0.5) AS usual FROM kept GROUP BY ALL),
grids AS (
    SELECT DISTINCT venue, symbol, lookback,
           100 - 100 * down * usual AS buy_below, 100 + 100 * up * usual AS sell_above
    FROM profiles, unnest([10, 20, 50, 100, 200]) l (lookback), unnest([2, 4, 8]) d (down), unnest([2, 4, 8]) u (up)
    WHERE 4 * lookback <= bar_count),
candidates AS (
    SELECT *, (row_number() OVER w - 1)::INT AS candidate, 'reversion' AS strategy FROM grids
    WINDOW w AS (PARTITION BY venue, symbol ORDER BY lookback, buy_below DESC, sell_above)),
signals AS (
    SELECT *, 100 * close_price / avg(close_price) OVER ({_TRIAL_WINDOW} ROWS lookback - 1 PRECEDING) AS level,
           if(n >= lookback - 1, {_above("buy_below", "level")} - {_above("level", "sell_above")}, 0) AS signal
    FROM candidates JOIN kept USING (venue, symbol)),
{_RESULTS},
ranked AS (SELECT *, max(return_pct) OVER (PARTITION BY venue, symbol) - return_pct <= 1e-9 AS leads FROM results)
SELECT venue, symbol, candidate, lookback, buy_below, sell_above, return_pct, trade_count,
       row_number() OVER (PARTITION BY venue, symbol ORDER BY leads DESC, candidate) = 1 AS is_best
FROM candidates JOIN ranked USING (venue, symbol, candidate)"""
