"""Fundamentals, alternative data and factor exposures of stocks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.numeric import (
    above,
    finite_or_null,
    to_flag,
    is_finite,
    relative_change,
    to_signal,
)
from tickloom.functions.ratios import PERIODS_PER_YEAR
from tickloom.functions.series import STOCK_SERIES
from tickloom.operators.prices.bars import with_returns
from tickloom.operators.prices.trailing import variance_of, with_long_means

INDEX_SYMBOL = "^BROAD"
FUNDAMENTAL_COLUMNS = (
    "trailing_pe",
    "price_to_book",
    "dividend_yield",
    "book_value",
    "debt_to_equity",
)
VOTE_COLUMNS = ("sentiment_vote", "pe_vote", "value_vote", "momentum_vote")
BARS_PER_MONTH = 20


def _finite_mean(values: Column) -> Column:
    finite = F.filter(values, lambda value: is_finite(value))
    return F.try_divide(
        F.aggregate(finite, F.lit(0.0), lambda acc, x: acc + x), F.array_size(finite)
    )


def company_profile(facts: DataFrame) -> DataFrame:
    """Return each stock's finite fundamentals, mean satellite intensity and mean card transaction growth."""
    counts = F.col("card_counts")
    growth = F.transform(
        counts, lambda count, day: relative_change(count, F.get(counts, day - 1))
    )
    return facts.select(
        "symbol",
        *[finite_or_null(name).alias(name) for name in FUNDAMENTAL_COLUMNS],
        _finite_mean(F.col("satellite_pixels")).alias("satellite_intensity"),
        _finite_mean(growth).alias("transaction_growth"),
    )


def index_returns(bars: DataFrame, index_symbol: str = INDEX_SYMBOL) -> DataFrame:
    """Return ``index_ret`` by date, with at most one row per calendar day."""
    index = with_returns(bars.filter(F.col("symbol") == index_symbol), STOCK_SERIES)
    return index.select("bar_date", F.col("ret").alias("index_ret"))


def with_beta(rows: DataFrame, index: DataFrame) -> DataFrame:
    """Add ``beta`` over the trailing year of dates on which both the stock and the index have a return."""
    stock_ret = F.col("ret")
    index_ret = F.col("index_ret")
    joined = rows.join(F.broadcast(index), "bar_date", "left")
    joined = joined.withColumn("paired", (stock_ret * index_ret).isNotNull())
    moments = {
        "x": index_ret,
        "y": stock_ret,
        "xx": index_ret * index_ret,
        "xy": index_ret * stock_ret,
    }
    x, y, xx, xy = map(F.col, moments)
    means = with_long_means(
        joined, STOCK_SERIES.per("paired"), PERIODS_PER_YEAR, **moments
    )
    return means.select(
        *rows.columns, F.try_divide(xy - x * y, variance_of(x, xx)).alias("beta")
    )


def with_style_factors(rows: DataFrame) -> DataFrame:
    """Add the size, value and momentum factors. The input bars must include ``book_value``."""
    close = F.col("close_price")
    turnover = F.when(F.col("volume") > 0, close * F.col("volume"))
    momentum = close / STOCK_SERIES.lag(
        close, PERIODS_PER_YEAR
    ) - close / STOCK_SERIES.lag(close, BARS_PER_MONTH)
    return rows.withColumns(
        {
            "size_factor": F.log(turnover),
            "value_factor": F.try_divide("book_value", turnover),
            "momentum_factor": momentum,
        }
    )


def with_factor_signals(
    bars: DataFrame, profile: DataFrame, sentiment: DataFrame
) -> DataFrame:
    """Add the non-indicator vote columns: news sentiment, P/E, value and momentum.

    A style factor's vote is 1 when it is above its trailing one-year mean.
    """
    factors = (
        bars.join(
            profile.select("symbol", "book_value", "trailing_pe"), "symbol", "left"
        )
        .join(sentiment.select("symbol", "sentiment"), "symbol", "left")
        .transform(with_style_factors)
    )
    styles = ("value", "momentum")
    means = {f"{s}_mean": F.col(f"{s}_factor") for s in styles}
    return with_long_means(factors, STOCK_SERIES, PERIODS_PER_YEAR, **means).select(
        *bars.columns,
        to_signal(F.col("sentiment") > 1e-12, F.col("sentiment") < -1e-12).alias(
            "sentiment_vote"
        ),
        to_signal(F.col("trailing_pe") < 15, F.col("trailing_pe") > 30).alias(
            "pe_vote"
        ),
        *[
            to_flag(above(f"{s}_factor", f"{s}_mean")).alias(f"{s}_vote")
            for s in styles
        ],
    )
