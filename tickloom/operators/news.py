"""Sentiment and term weights of news articles."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.numeric import TOLERANCE, is_finite, null_to_zero, to_signal
from tickloom.functions.text import tokens
from tickloom.functions.times import DAY_MS, explode_range, utc_day
from tickloom.operators.scaling.joins import lookup, disable_broadcast
from tickloom.session import materialize

ARTICLE_KEYS = ("article_id", "symbol")
# Output classes of the headline model, in tie-breaking order.
SENTIMENT_CLASSES = ("positive", "negative", "neutral")
HEADLINE_LOOKBACK_DAYS = 3
SIGNAL_PROBABILITY_THRESHOLD = 0.999


def has_text() -> Column:
    """Return whether an article has a title or a description."""
    return F.col("title").isNotNull() | F.col("description").isNotNull()


def article_text() -> Column:
    """Concatenate the title and description with a space, skipping nulls."""
    return F.concat_ws(" ", "title", "description")


def deduplicate_articles(raw: DataFrame, *columns: Column | str) -> DataFrame:
    """Return the keys and ``columns`` of articles with text, deduplicated by article and symbol."""
    return (
        raw.filter(has_text())
        .select(*ARTICLE_KEYS, *columns)
        .dropDuplicates(list(ARTICLE_KEYS))
    )


def article_polarity(raw: DataFrame, words: DataFrame) -> DataFrame:
    """Compute the mean polarity of lexicon words in each article's full text and in its title.

    Duplicate records do not affect the means, so the shuffle needed to deduplicate them is skipped.
    """
    lexicon = words.filter(is_finite("polarity")).select("word", "polarity")
    all_words = F.posexplode_outer(F.concat("title_words", tokens("description")))
    in_title = F.col("position") < F.col("title_length")
    return (
        raw.filter(has_text())
        .withColumn("title_words", tokens("title"))
        .withColumn("title_length", F.size("title_words"))
        .select(*ARTICLE_KEYS, "title_length", all_words.alias("position", "word"))
        .transform(lookup, lexicon, "word", "left")
        .groupBy(*ARTICLE_KEYS)
        .agg(
            null_to_zero(F.avg("polarity")).alias("polarity"),
            null_to_zero(F.avg(F.when(in_title, F.col("polarity")))).alias(
                "title_polarity"
            ),
        )
    )


def sentiment_per_symbol(polarities: DataFrame) -> DataFrame:
    """Average ``article_polarity`` per stock. Rows with only a symbol are not counted as articles."""
    return polarities.groupBy("symbol").agg(
        F.count("article_id").alias("article_count"),
        null_to_zero(F.avg("polarity")).alias("sentiment"),
        null_to_zero(F.avg("title_polarity")).alias("title_sentiment"),
    )


def is_scored() -> Column:
    """Return true if all three class scores are finite, otherwise null or false."""
    return reduce(and_, (is_finite(f"scores.{name}") for name in SENTIMENT_CLASSES))


def scored_headlines(raw: DataFrame) -> DataFrame:
    """Return the distinct articles per symbol that have a timestamp and three finite class scores."""
    scored = raw.filter(F.col("published_at").isNotNull() & is_scored())
    return scored.select(*ARTICLE_KEYS, "published_at", "scores.*").distinct()


def with_headline_sentiment(bars: DataFrame, headlines: DataFrame) -> DataFrame:
    """Add the sentiment, probability and signal for the three days up to each bar's midnight.

    Class scores in the lookback window are summed and passed through a softmax. Headlines are
    pre-aggregated per stock and day, so a burst of news is reduced to one row before the join.
    """
    score_sums = [F.sum(name).alias(name) for name in SENTIMENT_CLASSES]
    day = utc_day("published_at")
    past_midnight = F.pmod(F.unix_micros("published_at"), F.lit(1000 * DAY_MS)) > 0
    window_scores = (
        headlines.groupBy(
            "symbol",
            F.date_add(day, past_midnight.cast("int")).alias("first_date"),
            F.date_add(day, HEADLINE_LOOKBACK_DAYS).alias("last_date"),
        )
        .agg(F.count("*").alias("headline_count"), *score_sums)
        .withColumn("bar_date", explode_range(F.col("first_date"), F.col("last_date")))
        .groupBy("symbol", "bar_date")
        .agg(F.sum("headline_count").alias("headline_count"), *score_sums)
    )

    def predict_if_top_class(name: str) -> Column:
        is_top_class = F.col(name) >= F.greatest(*SENTIMENT_CLASSES) - TOLERANCE
        odds_against = sum(
            F.exp(F.col(other) - F.col(name))
            for other in SENTIMENT_CLASSES
            if other != name
        )
        return F.when(
            is_top_class,
            F.struct(F.lit(name).alias("name"), (1 / (1 + odds_against)).alias("p")),
        )

    label = F.col("winner.name")
    is_confident = F.col("winner.p") > SIGNAL_PROBABILITY_THRESHOLD
    return bars.join(
        window_scores.withColumn(
            "winner", F.coalesce(*map(predict_if_top_class, SENTIMENT_CLASSES))
        ),
        ["symbol", "bar_date"],
        "left",
    ).select(
        *bars.columns,
        null_to_zero("headline_count").alias("headline_count"),
        F.coalesce(label, F.lit("neutral")).alias("sentiment"),
        null_to_zero("winner.p").alias("probability"),
        to_signal(
            is_confident & (label == "positive"), is_confident & (label == "negative")
        ).alias("signal"),
    )


def tfidf(
    raw: DataFrame, words: DataFrame, min_doc_count: int = 2, max_doc_percent: int = 95
) -> DataFrame:
    """Compute L2-normalized TF-IDF weights per article, treating each stock's news as a separate corpus.

    Stop words and terms outside the document frequency limits for that corpus are excluded.
    """
    articles = deduplicate_articles(raw, article_text().alias("text"))
    term_counts = materialize(
        articles.select(
            *ARTICLE_KEYS, F.explode(tokens("text", min_length=2)).alias("term")
        )
        .transform(
            lookup,
            words.filter("is_stop").select(F.col("word").alias("term")),
            "term",
            "left_anti",
        )
        .groupBy(*ARTICLE_KEYS, "term")
        .agg(F.count("*").alias("term_count"))
    )
    corpus_sizes = articles.groupBy("symbol").agg(F.count("*").alias("article_count"))
    doc_count = F.col("doc_count")
    article_count = F.col("article_count")
    vocabulary = (
        term_counts.groupBy("symbol", "term")
        .agg(F.count("*").alias("doc_count"))
        .transform(lookup, disable_broadcast(corpus_sizes), "symbol")
        .filter(
            (doc_count >= min_doc_count)
            & (100 * doc_count <= max_doc_percent * article_count)
        )
    )
    weight = F.col("weight")
    l2_norm = F.sqrt(F.sum(weight * weight).over(Window.partitionBy(*ARTICLE_KEYS)))
    return (
        lookup(term_counts, disable_broadcast(vocabulary), ["symbol", "term"])
        .withColumn(
            "weight",
            F.col("term_count") * (F.log((1 + article_count) / (1 + doc_count)) + 1),
        )
        .select(
            "symbol",
            "article_id",
            "term",
            "term_count",
            doc_count,
            (weight / l2_norm).alias("weight"),
        )
    )
