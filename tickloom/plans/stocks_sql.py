"""DuckDB SQL reference queries for the ``stocks`` jobs."""

from tickloom.plans.inputs_sql import STOCK_BARS, last

BOLLINGER_SQUEEZE = f"""
WITH {STOCK_BARS},
bands AS (
    SELECT symbol, bar_date, n, if(n >= 4, avg(close_price) OVER w, NULL) AS middle_band,
           2 * stddev_pop(close_price) OVER w AS reach, 2 * reach / middle_band AS squeeze
    FROM bars WINDOW w AS {last(5)}),
years AS (SELECT *, list(squeeze) OVER {last(252)} AS recent FROM bands)
SELECT symbol, bar_date, middle_band, middle_band + reach AS upper_band,
       middle_band - reach AS lower_band, squeeze,
       if(n >= 255, len([x FOR x IN recent IF x < squeeze * (1 - 1e-9)])
                    + len([x FOR x IN recent IF x * (1 - 1e-9) <= squeeze]) + 1, NULL) / 504
           AS squeeze_rank
FROM years"""

VOLUME_FLOW_INDICATORS = f"""
WITH {STOCK_BARS},
typicals AS (SELECT *, (high_price + low_price + close_price) / 3 AS typical FROM bars),
flows AS (
    SELECT *, typical - lag(typical) OVER (PARTITION BY symbol ORDER BY n) AS shift,
           if(abs(shift) > 1e-9 * typical, sign(shift), 0) * typical * volume AS flow
    FROM typicals)
SELECT symbol, bar_date,
       sum(coalesce(sign(move), 1) * volume::DOUBLE) OVER (PARTITION BY symbol ORDER BY n) AS obv,
       if(n >= 14,
          coalesce(100 * sum(greatest(flow, 0)) OVER f / nullif(sum(abs(flow)) OVER f, 0), 0),
          NULL) AS mfi,
       n >= 19 AND volume > avg(volume) OVER v + 2 * stddev_samp(volume) OVER v AS unusual_volume
FROM flows WINDOW f AS {last(14)}, v AS {last(20)}"""

RETURN_BAND_REGIMES = f"""
WITH {STOCK_BARS}
SELECT symbol, bar_date, ret,
       if(n >= 300, avg(ret) OVER w, NULL) AS mean_ret,
       if(n >= 300, stddev_samp(ret) OVER w, NULL) AS std_ret,
       CASE WHEN ret > mean_ret + std_ret THEN 'Bull'
            WHEN ret < mean_ret - std_ret THEN 'Bear' ELSE 'Neutral' END AS regime
FROM bars WHERE n >= 49 WINDOW w AS {last(252)}"""

FACTOR_EXPOSURES = f"""
WITH {STOCK_BARS},
market AS (SELECT bar_date, ret AS index_ret FROM bars WHERE symbol = '^BROAD' AND n > 0),
betas AS (
    SELECT symbol, bar_date,
           covar_samp(ret, index_ret) OVER w / nullif(var_samp(index_ret) OVER w, 0) AS beta
    FROM bars JOIN market USING (bar_date) WHERE n > 0
    WINDOW w AS {last(252)} QUALIFY count(*) OVER w = 252)
SELECT symbol, bar_date, beta,
       ln(close_price * nullif(volume, 0)) AS size_factor,
       if(isfinite(book_value), book_value, NULL) / (close_price * nullif(volume, 0))
           AS value_factor,
       close_price / lag(close_price, 252) OVER w - close_price / lag(close_price, 20) OVER w
           AS momentum_factor,
       if(n >= 20, stddev_samp(ret) OVER {last(20)}, NULL) AS volatility_factor
FROM bars LEFT JOIN betas USING (symbol, bar_date) LEFT JOIN company_facts USING (symbol)
WINDOW w AS (PARTITION BY symbol ORDER BY n)"""

COMPANY_FEATURES = """
SELECT symbol,
       if(isfinite(trailing_pe), trailing_pe, NULL) AS trailing_pe,
       if(isfinite(price_to_book), price_to_book, NULL) AS price_to_book,
       if(isfinite(dividend_yield), dividend_yield, NULL) AS dividend_yield,
       if(isfinite(book_value), book_value, NULL) AS book_value,
       if(isfinite(debt_to_equity), debt_to_equity, NULL) AS debt_to_equity,
       list_avg([x FOR x IN satellite_pixels IF isfinite(x)]) AS satellite_intensity,
       list_avg([card_counts[i + 1] / nullif(card_counts[i], 0) - 1
                 FOR i IN range(1, len(card_counts))]) AS transaction_growth
FROM (SELECT DISTINCT symbol FROM stock_bars) LEFT JOIN company_facts USING (symbol)"""

OPTION_IV_SKEW = f"""
WITH {STOCK_BARS},
latest AS (
    SELECT symbol, max(bar_date) AS last_date, arg_max(close_price, n) AS last_close
    FROM bars GROUP BY ALL),
nearest AS (
    SELECT * FROM option_quotes JOIN latest USING (symbol)
    WHERE kind IN ('call', 'put') AND expiry >= last_date
      AND isfinite(strike) AND strike > 0 AND isfinite(implied_vol) AND implied_vol > 0
    QUALIFY expiry = min(expiry) OVER (PARTITION BY symbol) AND row_number() OVER (
        PARTITION BY symbol, expiry, kind
        ORDER BY abs(strike - last_close), strike, quote_id DESC) = 1)
SELECT symbol, last_close, expiry,
       max(strike) FILTER (kind = 'call') AS call_strike,
       max(implied_vol) FILTER (kind = 'call') AS call_iv,
       max(strike) FILTER (kind = 'put') AS put_strike,
       max(implied_vol) FILTER (kind = 'put') AS put_iv,
       put_iv - call_iv AS iv_skew
FROM nearest GROUP BY symbol, last_close, expiry"""

SYMBOL_RISK_PROFILE = f"""
WITH {STOCK_BARS},
curves AS (
    SELECT *, close_price / max(close_price) OVER (PARTITION BY symbol ORDER BY n) - 1 AS drawdown,
           quantile_cont(ret, 0.05) OVER (PARTITION BY symbol) AS threshold
    FROM bars)
SELECT symbol, arg_max(close_price, n) / arg_min(close_price, n) - 1 AS total_return,
       sqrt(252) * (avg(ret) - 0.02 / 252) / nullif(stddev_samp(ret), 0) AS sharpe,
       sqrt(252) * avg(ret) / nullif(sqrt(avg(if(ret > 0, 0, ret * ret))), 0) AS sortino,
       min(drawdown) AS max_drawdown,
       (pow(1 + total_return, 252 / count(ret)) - 1) / nullif(abs(max_drawdown), 0) AS calmar,
       max(threshold) AS var_95, avg(ret) FILTER (ret <= threshold) AS shortfall
FROM curves GROUP BY symbol HAVING count(ret) >= 2"""

CORRELATED_PAIRS = f"""
WITH {STOCK_BARS}
SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS shared_dates,
       corr(a.ret, b.ret) AS correlation
FROM bars a JOIN bars b ON a.bar_date = b.bar_date AND a.symbol < b.symbol
WHERE a.n > 0 AND b.n > 0
GROUP BY ALL HAVING shared_dates >= 60 AND correlation > 0.7 AND isfinite(correlation)"""
