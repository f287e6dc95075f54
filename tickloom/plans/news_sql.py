"""DuckDB SQL reference queries for the ``news`` jobs."""

from tickloom.plans.inputs_sql import STOCK_BARS

_ARTICLE_WORDS = r"""
articles AS (
    SELECT DISTINCT article_id, symbol, title, description FROM news_articles
    WHERE title IS NOT NULL OR description IS NOT NULL),
words AS (
    SELECT article_id, symbol, part, unnest(regexp_extract_all(lower(text), '[\pL\pN_]+')) AS word
    FROM (UNPIVOT articles ON title, description INTO NAME part VALUE text))"""

SYMBOL_SENTIMENT = f"""
WITH {_ARTICLE_WORDS},
scored AS (
    SELECT article_id, symbol, avg(polarity) AS whole, avg(polarity) FILTER (part = 'title') AS headline
    FROM words JOIN polarity_words USING (word) WHERE isfinite(polarity) GROUP BY ALL)
SELECT symbol, count(article_id) AS article_count, avg(coalesce(whole, 0)) AS sentiment,
       avg(coalesce(headline, 0)) AS title_sentiment
FROM (SELECT symbol FROM stock_bars UNION SELECT symbol FROM news_articles)
LEFT JOIN articles USING (symbol) LEFT JOIN scored USING (article_id, symbol)
GROUP BY ALL"""

NEWS_TFIDF = f"""
WITH {_ARTICLE_WORDS},
counts AS (
    SELECT symbol, article_id, word AS term, count(*) AS term_count,
           count(*) OVER (PARTITION BY symbol, word) AS doc_count
    FROM words ANTI JOIN (SELECT word FROM polarity_words WHERE is_stop) USING (word)
    WHERE length(word) >= 2 GROUP BY symbol, article_id, word),
weighted AS (
    SELECT *, term_count * (ln((1 + n) / (1 + doc_count)) + 1) AS raw
    FROM counts JOIN (SELECT symbol, count(*) AS n FROM articles GROUP BY ALL) USING (symbol)
    WHERE doc_count >= 2 AND 100 * doc_count <= 95 * n)
SELECT symbol, article_id, term, term_count, doc_count,
       raw / sqrt(sum(raw * raw) OVER (PARTITION BY symbol, article_id)) AS weight
FROM weighted"""

HEADLINE_WINDOW_SENTIMENT = f"""
WITH {STOCK_BARS},
headlines AS (
    SELECT DISTINCT article_id, symbol, published_at AT TIME ZONE 'UTC' AS utc, scores.*
    FROM news_articles
    WHERE isfinite(scores.positive) AND isfinite(scores.negative) AND isfinite(scores.neutral)),
sums AS (
    SELECT b.symbol, bar_date, count(utc) AS headline_count, sum(positive) AS up,
           sum(negative) AS down, sum(neutral) AS level, greatest(up, down, level) AS top
    FROM bars b
    LEFT JOIN headlines h ON b.symbol = h.symbol AND utc BETWEEN bar_date - 3 AND bar_date
    GROUP BY b.symbol, bar_date)
SELECT symbol, bar_date, headline_count,
       CASE WHEN up >= top - 1e-9 THEN 'positive'
            WHEN down >= top - 1e-9 THEN 'negative' ELSE 'neutral' END AS sentiment,
       coalesce(1 / (exp(up - top) + exp(down - top) + exp(level - top)), 0) AS probability,
       if(probability > 0.999, (sentiment = 'positive')::INT - (sentiment = 'negative')::INT, 0)
           AS signal
FROM sums"""
