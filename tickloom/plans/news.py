"""Stock news analytics jobs: sentiment, TF-IDF and topic modeling."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.models.topics import ConvergenceCriteria, fit_topics, top_terms
from tickloom.operators import news
from tickloom.operators.scaling.joins import union_all
from tickloom.plans.inputs import InputTables


def symbol_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean article and title polarity per stock, defaulting to 0 if it has no articles.

    A text's polarity is the mean score of its words found in the polarity lexicon. One row per stock
    with bars or news.
    """
    inputs = InputTables(spark, data_dir)
    symbol_dfs = [
        inputs.raw(name).select("symbol") for name in ("stock_bars", "news_articles")
    ]
    return news.sentiment_per_symbol(
        union_all([inputs.article_polarity(), *symbol_dfs])
    )


def headline_window_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sentiment, probability and signal from the headlines in the three days before each bar.

    Scores are summed, so headlines with the same sentiment raise the probability. A signal requires a
    probability above 0.999. One row per bar.
    """
    inputs = InputTables(spark, data_dir)
    headlines = news.scored_headlines(inputs.raw("news_articles"))
    return news.with_headline_sentiment(
        inputs.stock_bars().select("symbol", "bar_date"), headlines
    )


def news_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the TF-IDF weight of each term in each article, using each stock's news as a corpus.

    Terms that distinguish an article from the stock's other news get the highest weights. One row per
    article and retained term; this is the input to ``news_topics``.
    """
    inputs = InputTables(spark, data_dir)
    return news.tfidf(inputs.raw("news_articles"), inputs.raw("polarity_words"))


def news_topics(
    spark: SparkSession,
    data_dir: str,
    *,
    convergence: ConvergenceCriteria = ConvergenceCriteria()
) -> DataFrame:
    """Fit five topics to each stock's news and return the top ten terms per topic.

    Summarizes a stock's news coverage. A separate model is fitted for each stock with at least ten terms.
    """
    return top_terms(fit_topics(news_tfidf(spark, data_dir), convergence))
