"""DuckDB SQL equivalents of jobs in ``bar_history``."""

from tickloom.plans.markets_sql import RULE_SIGNALS
from tickloom.plans.stocks_sql import BOLLINGER_SQUEEZE, VOLUME_FLOW_INDICATORS
from tickloom.streaming.runner import DEFAULT_DELIVERIES

BUCKETED_INDICATORS = f"""
SELECT symbol, bar_date, middle_band, upper_band, lower_band, squeeze, obv, mfi
FROM ({BOLLINGER_SQUEEZE}) JOIN ({VOLUME_FLOW_INDICATORS}) USING (symbol, bar_date)"""

RESTATED_SIGNALS = f"""
WITH delivered AS (
    SELECT * FROM candles WHERE row_id < (
        SELECT min(row_id) + (max(row_id)::HUGEINT - min(row_id) + 1) * {DEFAULT_DELIVERIES - 1} // {DEFAULT_DELIVERIES} FROM candles)),
earlier AS (WITH candles AS (SELECT * FROM delivered), {RULE_SIGNALS} SELECT * FROM signals),
latest AS (WITH {RULE_SIGNALS} SELECT * FROM signals)
SELECT venue, symbol, bar_time,
       CASE WHEN e.n IS NULL THEN if(l.bar_time < max(e.bar_time) OVER (PARTITION BY venue, symbol), 'late', 'new')
            WHEN (e.open_price, e.high_price, e.low_price, e.close_price, e.volume)
               = (l.open_price, l.high_price, l.low_price, l.close_price, l.volume) THEN 'unchanged'
            ELSE 'corrected' END AS change,
       l.close_price, l.ma_signal, l.trend_signal, l.rsi_signal, e.close_price AS earlier_close,
       e.ma_signal AS earlier_ma_signal, e.trend_signal AS earlier_trend_signal, e.rsi_signal AS earlier_rsi_signal,
       e.n IS NOT NULL AND (e.ma_signal, e.trend_signal, e.rsi_signal) <> (l.ma_signal, l.trend_signal, l.rsi_signal)
           AS restated
FROM latest l LEFT JOIN earlier e USING (venue, symbol, bar_time)"""
