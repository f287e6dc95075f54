"""A price direction classifier retrained weekly on the previous week's data.

The model is a diagonal linear discriminant whose parameters are class means and variances, so a
single aggregation trains the models for any number of weeks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.numeric import to_flag, logistic, null_to_zero
from tickloom.functions.series import MARKET_SERIES
from tickloom.functions.times import utc_week


def _feature_columns() -> list[Column]:
    """Return price, volume and return features, log-scaled to be comparable across markets."""
    log_close = F.log("close_price")
    log_ratios = [
        F.log(name) - log_close
        for name in ("open_price", "high_price", "low_price", "previous_close")
    ]
    return [log_close, F.log1p("volume"), *log_ratios]


def with_week(samples: DataFrame) -> DataFrame:
    """Add ``week_start``, the Monday of the week containing the sample's bar."""
    return samples.withColumn("week_start", utc_week("bar_time"))


def fit_weekly_models(samples: DataFrame, weeks: DataFrame) -> DataFrame:
    """Fit a model for each of ``weeks`` that has samples entirely within the previous week."""
    is_up = F.col("target") == 1

    def fit_feature(feature: Column) -> Column:
        positive_mean = F.avg(F.when(is_up, feature))
        negative_mean = F.avg(F.when(~is_up, feature))
        slope = (positive_mean - negative_mean) / (F.var_pop(feature) + 1e-12)
        return F.struct(
            slope.alias("slope"), ((positive_mean + negative_mean) / 2).alias("centre")
        )

    return (
        samples.filter(utc_week("next_time") == F.col("week_start"))
        .withColumn("week_start", F.date_add("week_start", 7))
        .join(F.broadcast(weeks), "week_start", "left_semi")
        .groupBy("week_start")
        .agg(
            F.count("*").alias("train_count"),
            F.avg("target").alias("prior"),
            F.array(*map(fit_feature, _feature_columns())).alias("terms"),
        )
    )


def score_weekly_samples(samples: DataFrame, models: DataFrame) -> DataFrame:
    """Predict the probability of a price increase for each sample whose week has a model."""
    prior, terms = F.col("prior"), F.col("terms")
    score = sum(
        terms[i]["slope"] * (feature - terms[i]["centre"])
        for i, feature in enumerate(_feature_columns())
    )
    posterior = logistic(F.log(F.try_divide(prior, 1 - prior)) + null_to_zero(score))
    return (
        samples.join(F.broadcast(models), "week_start")
        .withColumn("probability", F.when(prior.isin(0, 1), prior).otherwise(posterior))
        .select(
            *MARKET_SERIES.keys,
            MARKET_SERIES.time,
            "week_start",
            "train_count",
            "target",
            "probability"
        )
        .withColumn("predicted", to_flag(F.col("probability") > 0.5))
    )
