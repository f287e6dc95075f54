"""Stock market regimes, the feature table built on them and regime-based trading signals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.numeric import TOLERANCE, above, to_flag
from tickloom.functions.ratios import PERIODS_PER_YEAR
from tickloom.functions.series import STOCK_SERIES
from tickloom.operators.prices import indicators
from tickloom.operators.prices.indicators import with_indicators
from tickloom.operators.prices.trailing import variance_of, with_long_means

# First bar with a value for the 50-bar moving average, the model feature with the longest lookback.
FIRST_FULL_BAR = 49

DAILY_INDICATORS = (
    "close_price",
    "ret",
    "volatility",
    "rsi",
    "macd",
    "atr",
    "adx",
    "obv",
    "mfi",
)


def all_indicators(returns: DataFrame) -> DataFrame:
    """Add all smoothed, volume and band indicators to stock bars, including warm-up rows."""
    return with_indicators(
        returns,
        indicators.volatility(),
        indicators.bollinger_bands(),
        indicators.volume_flow(),
        indicators.adx(),
        indicators.wilder_indicators(),
    )


def build_feature_table(returns: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return daily indicators, ``log_ret``, ``squeeze_rank``, ``regime`` and ``passthrough_cols`` after the warm-up.

    The regime is 1 while the 50-bar moving average is above the 200-bar one. The regime and the rank
    use only rows after the warm-up, so they need an additional warm-up period.
    """
    return _compute_bar_features(returns, *passthrough_cols).filter("warm").drop("warm")


def _compute_bar_features(returns: DataFrame, *passthrough_cols: str) -> DataFrame:
    is_warmed_up = F.col("bar_no") >= indicators.WARM_UP_BARS
    log_ret = F.log(F.col("close_price") / F.col("previous_close")).alias("log_ret")
    regime = to_flag(above("sma_50", "sma_200")).alias("regime")
    squeeze = F.when(is_warmed_up, F.col("squeeze")).alias("squeeze")
    # Compute the simple moving averages before smoothing to avoid an extra sort.
    return (
        returns.withColumn("sma_50", STOCK_SERIES.mean("close_price", 50))
        .transform(
            with_long_means,
            STOCK_SERIES,
            200,
            sma_200=F.when(is_warmed_up, F.col("close_price")),
        )
        .transform(all_indicators)
        .select(
            "symbol",
            "bar_date",
            *passthrough_cols,
            *DAILY_INDICATORS,
            log_ret,
            regime,
            squeeze,
            is_warmed_up.alias("warm")
        )
        .transform(indicators.with_squeeze_rank)
        .drop("squeeze")
    )


def compute_strict_signals(returns: DataFrame) -> DataFrame:
    """Return each bar's close, return and ``strict_signal``, which is 0 during the warm-up."""
    signal = (
        F.when(F.col("warm"), F.col("strict_signal"))
        .otherwise(0)
        .alias("strict_signal")
    )
    signals_df = with_regime_signals(_compute_bar_features(returns))
    return signals_df.select("symbol", "bar_date", "close_price", "ret", signal)


def with_regime_signals(features: DataFrame) -> DataFrame:
    """Add ``basic_signal`` and ``strict_signal``: signed counts of the conditions that confirm the regime.

    The strict signal requires money flow to confirm the RSI and trend strength to confirm the MACD,
    and counts a band squeeze as an upcoming breakout in the regime's direction.
    """
    rsi = F.col("rsi")
    mfi = F.col("mfi")
    macd = F.col("macd")
    macd_tolerance = TOLERANCE * F.col("close_price")
    is_bull = F.col("regime") == 1
    direction = F.when(is_bull, 1).otherwise(-1)
    is_rsi_extreme = F.when(is_bull, rsi < 30).otherwise(rsi > 70)
    is_mfi_extreme = F.when(is_bull, mfi < 20).otherwise(mfi > 80)
    has_momentum = direction * macd > macd_tolerance
    strict_score = (
        to_flag(is_rsi_extreme & is_mfi_extreme)
        + to_flag(has_momentum & (F.col("adx") > 25))
        + to_flag(F.col("squeeze_rank") < 0.2)
    )
    return features.withColumns(
        {
            "basic_signal": direction
            * (to_flag(is_rsi_extreme) + to_flag(has_momentum)),
            "strict_signal": direction * strict_score,
        }
    )


def with_band_regime(df: DataFrame) -> DataFrame:
    """Label each row by whether ``ret`` is above, below or within one standard deviation of its one-year mean."""
    ret = F.col("ret")
    mean = F.col("mean_ret")
    stddev = F.col("std_ret")
    window_size = PERIODS_PER_YEAR
    variance = variance_of(mean, F.col("mean_square")) * window_size / (window_size - 1)
    stats_df = (
        with_long_means(
            df, STOCK_SERIES, window_size, mean_ret=ret, mean_square=ret * ret
        )
        .withColumn("std_ret", F.sqrt(variance))
        .drop("mean_square")
    )
    # Constant returns are neutral, even if floating-point error makes them differ from their mean.
    label = F.when(stddev == 0, "Neutral").when(ret > mean + stddev, "Bull")
    label = label.when(ret < mean - stddev, "Bear").otherwise("Neutral")
    return stats_df.withColumn("regime", label)
