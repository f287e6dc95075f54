"""Reference implementations of the news sentiment and TF-IDF jobs."""

import math
import re
from collections import Counter
from datetime import datetime, time, timezone

from tests.plain.data import DAY, finite, group_by, mean, once

CLASSES = ("positive", "negative", "neutral")


def words(text):
    return re.findall(r"\w+", (text or "").lower())


def stored_articles(tables):
    for a in tables.articles:
        yield a.article_id, a.symbol, a.published_at, a.text, *[
            (a.scores or {}).get(c) for c in CLASSES
        ]


def symbol_sentiment(tables):
    lexicon = {
        w.word: w.polarity for w in tables.raw("polarity_words") if finite(w.polarity)
    }

    def score_polarity(text):
        return mean([lexicon[word] for word in words(text) if word in lexicon] or [0])

    articles_by_symbol = group_by(tables.articles, "symbol")
    for symbol in {
        row.symbol
        for name in ("stock_bars", "news_articles")
        for row in tables.raw(name)
    }:
        rows = articles_by_symbol.get(symbol, [])
        text_scores = [score_polarity(a.text) for a in rows]
        title_scores = [score_polarity(a.title) for a in rows]
        yield symbol, len(rows), mean(text_scores or [0]), mean(title_scores or [0])


def headline_window_sentiment(tables):
    articles = once(tables.raw("news_articles"), "article_id", "symbol")
    scored = [
        a
        for a in articles
        if a.published_at and a.scores and all(map(finite, a.scores.values()))
    ]
    headlines = group_by(scored, "symbol")
    for symbol, bars in tables.stocks.items():
        for bar in bars:
            midnight = datetime.combine(bar.bar_date, time(), timezone.utc)
            window = [
                a
                for a in headlines.get(symbol, [])
                if midnight - 3 * DAY <= a.published_at <= midnight
            ]
            if not window:
                yield symbol, bar.bar_date, 0, "neutral", 0.0, 0
                continue
            sums = {name: math.fsum(a.scores[name] for a in window) for name in CLASSES}
            label = next(
                name for name in CLASSES if sums[name] >= max(sums.values()) - 1e-9
            )
            probability = 1 / sum(
                math.exp(total - sums[label]) for total in sums.values()
            )
            signal = (1, -1, 0)[CLASSES.index(label)] if probability > 0.999 else 0
            yield symbol, bar.bar_date, len(window), label, probability, signal


def stream_news_signals(tables):
    open_prices = {
        (s, bar.bar_date): bar.open_price
        for s, bars in tables.stocks.items()
        for bar in bars
    }
    for symbol, day, count, _, probability, signal in headline_window_sentiment(tables):
        if signal:
            price = open_prices[symbol, day]
            side, take_profit, stop_loss = (
                ("buy", 1.2, 0.95) if signal > 0 else ("sell", 0.8, 1.05)
            )
            yield symbol, day, count, probability, side, round(
                50_000 / price
            ), take_profit * price, stop_loss * price


def news_tfidf(tables):
    stop_words = {w.word for w in tables.raw("polarity_words") if w.is_stop}
    for symbol, articles in group_by(tables.articles, "symbol").items():
        term_freqs = [
            Counter(w for w in words(a.text) if len(w) > 1 and w not in stop_words)
            for a in articles
        ]
        doc_freq, num_docs = Counter(
            term for term_freq in term_freqs for term in term_freq
        ), len(articles)
        for article, term_freq in zip(articles, term_freqs):
            terms = [
                term
                for term in term_freq
                if doc_freq[term] >= 2 and 100 * doc_freq[term] <= 95 * num_docs
            ]
            weights = [
                term_freq[term] * (math.log((1 + num_docs) / (1 + doc_freq[term])) + 1)
                for term in terms
            ]
            l2_norm = math.hypot(*weights)
            for term, weight in zip(terms, weights):
                yield symbol, article.article_id, term, term_freq[term], doc_freq[
                    term
                ], weight / l2_norm
