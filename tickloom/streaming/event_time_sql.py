"""DuckDB reference queries for the results of the event-time streams once all input has arrived."""

from tickloom.plans.inputs_sql import BOT_TRADES, IS_VALID_BAR, TICKS

STREAM_CLOSED_BARS = f"""
WITH {TICKS},
judged AS (
    SELECT *, date_trunc('hour', epoch_ms(tick_ms)) AS start, epoch_ms(start + INTERVAL 2 HOURS) AS closing,
           max(tick_ms) OVER (ORDER BY tick_id) < closing AS timely, max(tick_ms) OVER () >= closing AS closed
    FROM priced)
SELECT venue, symbol, start AT TIME ZONE 'UTC' AS bar_time,
       arg_min(price, n) FILTER (timely) AS open_price, max(price) FILTER (timely) AS high_price,
       min(price) FILTER (timely) AS low_price, arg_max(price, n) FILTER (timely) AS close_price,
       sum(if(timely AND isfinite(amount) AND amount > 0, amount, 0)) AS volume,
       count(*) FILTER (timely) AS tick_count, count(*) FILTER (NOT timely) AS late_count, closed AS is_closed
FROM judged GROUP BY ALL"""

STREAM_POLL_DEDUP = f"""
WITH screened AS (
    SELECT *, CASE WHEN ({IS_VALID_BAR}) IS NOT TRUE THEN 'unsound'
                   WHEN epoch_us(fetched_at) > 1000 * (open_ms + 50 * 3600000) THEN 'late' END AS fault
    FROM candles),
fates AS (
    SELECT *, coalesce(fault, if(row_number() OVER alike = 1, 'passed', 'repeat')) AS fate FROM screened
    WINDOW alike AS (
        PARTITION BY fault, venue, symbol, open_ms, open_price, high_price, low_price, close_price, volume))
SELECT venue, symbol, epoch_ms(open_ms) AT TIME ZONE 'UTC' AS bar_time,
       count(*) FILTER (fate = 'unsound') AS unsound_count, count(*) FILTER (fate = 'late') AS late_count,
       count(*) FILTER (fate = 'repeat') AS repeat_count, count(*) FILTER (fate = 'passed') AS passed_count,
       coalesce(list_sort(list(close_price) FILTER (fate = 'passed')), []) AS passed_closes
FROM fates GROUP BY ALL"""

STREAM_BAR_HEADLINES = f"""
WITH sound AS (
    SELECT symbol, bar_date, max(bar_date) OVER (ORDER BY fetched_at, bar_date) > bar_date AS behind
    FROM stock_bars WHERE {IS_VALID_BAR}),
days AS (SELECT symbol, bar_date, bool_and(behind) AS is_late FROM sound GROUP BY ALL),
headlines AS (
    SELECT DISTINCT article_id, symbol, published_at AT TIME ZONE 'UTC' AS published,
           max(published) OVER (ORDER BY article_id, published_at) > published + INTERVAL 1 HOUR AS overtaken
    FROM news_articles
    WHERE published_at IS NOT NULL
      AND isfinite(scores.positive) AND isfinite(scores.negative) AND isfinite(scores.neutral))
SELECT d.symbol, bar_date, is_late,
       coalesce(list_sort(list(article_id) FILTER (NOT (is_late OR overtaken))), []) AS article_ids,
       count(article_id) FILTER (is_late OR overtaken) AS missed_count
FROM days d LEFT JOIN headlines h ON d.symbol = h.symbol AND published BETWEEN bar_date - 3 AND bar_date
GROUP BY ALL"""

STREAM_TRADE_BURSTS = f"""
WITH {BOT_TRADES},
gaps AS (
    SELECT *, utc > lag(utc) OVER (PARTITION BY account_id ORDER BY utc) + INTERVAL 1 HOUR AS begins FROM trades),
numbered AS (SELECT *, count(*) FILTER (begins) OVER (PARTITION BY account_id ORDER BY utc) AS burst FROM gaps)
SELECT account_id, min(traded_at) AS first_at, max(traded_at) AS last_at, count(*) AS trade_count,
       count(*) FILTER (side = 'buy') AS buy_count, count(DISTINCT (venue, symbol)) AS market_count,
       sum(price * position_size) AS traded_value
FROM numbered GROUP BY account_id, burst"""

STREAM_BREAKER_ALERTS = f"""
WITH {BOT_TRADES},
finished AS (
    SELECT venue, symbol, close_price, open_ms + 3600000 AS end_ms,
           max(open_ms) OVER (ORDER BY fetched_at, open_ms, row_id) <= open_ms + 50 * 3600000 AS timely
    FROM candles WHERE {IS_VALID_BAR} AND epoch_us(fetched_at) >= 1000 * (open_ms + 3600000)),
spans AS (
    SELECT *, lead(traded_at) OVER (PARTITION BY account_id, venue, symbol ORDER BY traded_at, trade_id) AS next_at
    FROM trades),
breaches AS (
    SELECT account_id, venue, symbol, end_ms, max(abs(close_price - price) / price) AS move
    FROM spans JOIN finished USING (venue, symbol)
    WHERE timely AND epoch_us(traded_at) <= 1000 * end_ms AND coalesce(1000 * end_ms < epoch_us(next_at), true)
    GROUP BY ALL HAVING move > 0.1),
marked AS (
    SELECT *, coalesce(end_ms - lag(end_ms) OVER own > 3600000, true) AS starts FROM breaches
    WINDOW own AS (PARTITION BY account_id, venue, symbol ORDER BY end_ms)),
joined AS (
    SELECT *, max(if(starts, end_ms, NULL)) OVER (PARTITION BY account_id, venue, symbol ORDER BY end_ms) AS paused_ms
    FROM marked),
notices AS (
    SELECT account_id, venue, symbol, 'pause' AS kind, end_ms AS notice_ms, paused_ms, 1 AS breach_count, move
    FROM joined WHERE starts
    UNION ALL
    SELECT account_id, venue, symbol, 'resume', max(end_ms) + 3600000, paused_ms, count(*), max(move)
    FROM joined GROUP BY account_id, venue, symbol, paused_ms)
SELECT account_id, venue, symbol, kind, epoch_ms(notice_ms) AT TIME ZONE 'UTC' AS notice_at,
       epoch_ms(paused_ms) AT TIME ZONE 'UTC' AS paused_at, breach_count, move AS max_move
FROM notices WHERE notice_ms + 50 * 3600000 < (SELECT max(end_ms) FROM finished)"""
