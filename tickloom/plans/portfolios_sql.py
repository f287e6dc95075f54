"""DuckDB SQL reference queries for the ``portfolios`` jobs."""

from tickloom.plans.inputs_sql import STOCK_BARS

_PAIRED_RETURNS = f"""{STOCK_BARS},
listed AS (SELECT DISTINCT portfolio_id, unnest(symbols) AS symbol, start_date, end_date FROM portfolios),
shared AS (
    SELECT portfolio_id, symbol, bar_date, ret,
           count(DISTINCT symbol) OVER (PARTITION BY portfolio_id) AS members
    FROM listed JOIN bars USING (symbol) WHERE n > 0 AND bar_date BETWEEN start_date AND end_date
    QUALIFY count(*) OVER (PARTITION BY portfolio_id, bar_date) = members),
panel AS (
    SELECT *, ret - avg(ret) OVER w AS centred FROM shared
    WINDOW w AS (PARTITION BY portfolio_id, symbol) QUALIFY count(*) OVER w > members),
paired AS (
    SELECT portfolio_id, a.symbol AS symbol_a, b.symbol AS symbol_b, a.ret AS x, b.ret AS y,
           a.centred * b.centred AS product
    FROM panel a JOIN panel b USING (portfolio_id, bar_date))"""

PORTFOLIO_COVARIANCE = f"""
WITH {_PAIRED_RETURNS}
SELECT portfolio_id, symbol_a, symbol_b, count(*) AS panel_dates, 252 * avg(x) AS return_a,
       252 * avg(y) AS return_b, 252 * covar_samp(x, y) AS covariance,
       covar_samp(x, y) / nullif(stddev_samp(x) * stddev_samp(y), 0) AS correlation
FROM paired WHERE symbol_a <= symbol_b GROUP BY ALL"""

SHRUNK_COVARIANCE = f"""
WITH {_PAIRED_RETURNS},
cells AS (
    SELECT portfolio_id, symbol_a, symbol_b, avg(product) AS s, var_pop(product) / count(*) AS noise
    FROM paired GROUP BY ALL),
targets AS (
    SELECT *,
           if(symbol_a = symbol_b, avg(s) OVER (PARTITION BY portfolio_id, symbol_a = symbol_b), 0)
               AS target
    FROM cells),
shrunk AS (
    SELECT *, sum(pow(s - target, 2)) OVER w AS distance,
           if(distance = 0, 0, least(sum(noise) OVER w, distance) / distance) AS shrinkage
    FROM targets WINDOW w AS (PARTITION BY portfolio_id))
SELECT portfolio_id, symbol_a, symbol_b, shrinkage,
       252 * ((1 - shrinkage) * s + shrinkage * target) AS covariance
FROM shrunk WHERE symbol_a <= symbol_b"""
