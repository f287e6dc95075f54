"""Train/test splits and cross-validation fold assignment.

Random splits hash the row's key instead of drawing a random number, so assignments are
deterministic across repartitioning and task retries.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickloom.functions.series import Series

SEED = 42
NUM_FOLDS = 5


def random_fold(series: Series, salt: str) -> Column:
    """Assign each row to one of five equally likely folds; different salts give independent assignments."""
    row_hash = F.xxhash64(F.lit(SEED), F.lit(salt), *series.keys, *series.order)
    return F.pmod(row_hash, F.lit(NUM_FOLDS)).cast("int")


def held_out(series: Series) -> Column:
    """Flag about 20% of the rows as the holdout set."""
    return random_fold(series, "holdout") == 0


def expanding_fold(row_index: Column, row_count: Column) -> Column:
    """Return the expanding-window test fold for a row in time order, or -1 for training-only rows.

    The five test folds cover the end of the series, each with ``floor(row_count / 6)`` rows. Each
    fold's training set is all preceding rows.
    """
    fold_size = F.floor(row_count / (NUM_FOLDS + 1))
    offset = row_index - (row_count - NUM_FOLDS * fold_size)
    return (
        F.when(offset >= 0, F.floor(F.try_divide(offset, fold_size)))
        .otherwise(-1)
        .cast("int")
    )


def derive_seed(*columns: Column | str) -> Column:
    """Derive a deterministic, non-negative random seed from the given columns."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(SEED), *columns), 1)
