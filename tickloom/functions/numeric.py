"""Checks and comparisons for doubles that may be null, NaN or infinite."""

import math

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

# Equality tolerance, relative to the larger magnitude. Prevents signals from firing on floating-point
# rounding error, for example when two averages of a constant price differ in the last bit.
TOLERANCE = 1e-9

Operand = Column | str | float


def as_column(value: Operand) -> Column:
    """Coerce a column, column name or numeric literal to a Column."""
    return F.col(value) if isinstance(value, str) else F.lit(value)


def is_finite(value: Operand) -> Column:
    """Check that the value is neither infinite nor NaN, which Spark orders above infinity."""
    return F.abs(as_column(value)) < math.inf


def is_positive(value: Operand) -> Column:
    """Check that the value is finite and positive, in a form that supports Parquet predicate pushdown."""
    column = as_column(value)
    return (column > 0) & (column < math.inf)


def finite_or_null(value: Operand) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(value), as_column(value))


def null_to_zero(value: Operand) -> Column:
    """Replace null with 0."""
    return F.coalesce(as_column(value), F.lit(0))


def null_to_false(condition: Column) -> Column:
    """Replace null with false."""
    return F.coalesce(condition, F.lit(False))


def to_flag(condition: Column) -> Column:
    """Return 1 if the condition is true, otherwise 0."""
    return F.when(condition, 1).otherwise(0)


def to_signal(up: Column, down: Column) -> Column:
    """Return 1 if ``up`` is true, -1 if ``down`` is true, otherwise 0."""
    return F.when(up, 1).when(down, -1).otherwise(0)


def long_or_short(condition: Column) -> Column:
    """Return 1 (long) if the condition is true, otherwise -1 (short)."""
    return F.when(condition, 1).otherwise(-1)


def above(left: Operand, right: Operand) -> Column:
    """Check that ``left`` exceeds ``right`` by more than the relative tolerance."""
    left, right = as_column(left), as_column(right)
    return left - right > TOLERANCE * F.greatest(F.abs(left), F.abs(right))


def above_with_tolerance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Apply the ``above`` comparison to NumPy arrays; false where either value is NaN."""
    return left - right > TOLERANCE * np.maximum(np.abs(left), np.abs(right))


def exceeds(left: Operand, right: Operand) -> Column:
    """Return ``left > right`` for limit checks; a null or NaN on either side is not a breach."""
    left = as_column(left)
    return null_to_false((left > as_column(right)) & ~F.isnan(left))


def relative_change(new: Operand, old: Operand) -> Column:
    """Return ``new / old - 1``, or null if ``old`` is 0."""
    return F.try_divide(as_column(new), as_column(old)) - 1


def logistic(log_odds: Column) -> Column:
    """Convert log odds to a probability."""
    return 1 / (1 + F.exp(-log_odds))


def normal_cdf(value: Column) -> Column:
    """Compute the standard normal CDF with an absolute error of about 1e-15.

    Spark has no error function, so this sums the series in Marsaglia, "Evaluating the Normal
    Distribution" (2004). The input is clamped to eight standard deviations.
    """
    x = F.when(value > 8, 8.0).when(value < -8, -8.0).otherwise(value)
    odd_numbers = F.sequence(F.lit(241), F.lit(3), F.lit(-2))
    series_sum = F.aggregate(
        odd_numbers, F.lit(1.0), lambda acc, k: 1 + acc * x * x / k
    )
    return 0.5 + x * series_sum * F.exp(-x * x / 2) / math.sqrt(2 * math.pi)
