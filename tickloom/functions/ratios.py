"""Aggregate expressions for performance, risk and model evaluation metrics."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

PERIODS_PER_YEAR = 252
RISK_FREE_RATE = 0.02
TAIL_PROBABILITY = 0.05


def sharpe_ratio(return_col: str, risk_free_rate: float = RISK_FREE_RATE) -> Column:
    """Compute annualized excess return divided by volatility; null if the returns are constant."""
    excess_return = F.avg(return_col) - risk_free_rate / PERIODS_PER_YEAR
    return F.try_divide(
        math.sqrt(PERIODS_PER_YEAR) * excess_return, F.stddev_samp(return_col)
    )


def sortino_ratio(return_col: str) -> Column:
    """Compute annualized return divided by downside deviation; null if no return is negative."""
    loss = F.when(F.col(return_col) > 0, 0.0).otherwise(F.col(return_col))
    return F.try_divide(
        math.sqrt(PERIODS_PER_YEAR) * F.avg(return_col), F.sqrt(F.avg(loss * loss))
    )


def calmar_ratio(
    growth_factor: Column, periods: Column, max_drawdown: Column
) -> Column:
    """Compute the compound annual growth rate divided by maximum drawdown; null if there is no drawdown."""
    cagr = F.pow(growth_factor, F.try_divide(F.lit(PERIODS_PER_YEAR), periods)) - 1
    return F.try_divide(cagr, F.abs(max_drawdown))


def value_at_risk(return_col: Column | str) -> Column:
    """Compute historical VaR as the signed, linearly interpolated 5th percentile of returns."""
    return F.percentile(return_col, TAIL_PROBABILITY)


def r_squared(actual: str, predicted: str) -> Column:
    """Compute the fraction of the variance in ``actual`` explained by ``predicted``."""
    residual = F.col(actual) - F.col(predicted)
    return 1 - F.try_divide(F.avg(residual * residual), F.var_pop(actual))


def accuracy(actual: str, predicted: str) -> Column:
    """Compute the fraction of rows whose prediction matches the label."""
    return F.avg((F.col(actual) == F.col(predicted)).cast("double"))


def classification_scores(actual: str, predicted: str) -> list[Column]:
    """Compute accuracy, precision, recall and F1 for 0/1 labels; a metric is null if its denominator is 0."""
    true_positives = F.sum(F.col(actual) * F.col(predicted))
    return [
        accuracy(actual, predicted).alias("accuracy"),
        F.try_divide(true_positives, F.sum(predicted)).alias("precision"),
        F.try_divide(true_positives, F.sum(actual)).alias("recall"),
        F.try_divide(2 * true_positives, F.sum(actual) + F.sum(predicted)).alias("f1"),
    ]
