"""Binary search over sorted array columns."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bisect_array(
    is_before: Callable[[Column], Column], max_length: int = 2**30
) -> Column:
    """Return the insertion point of a target value in a sorted array, using binary search.

    ``is_before`` tests whether the element at an index precedes the target. It must return false
    or null for indices past the end of the array.
    """

    def advance(position: Column, step: Column) -> Column:
        return F.when(is_before(position + step - 1), position + step).otherwise(
            position
        )

    step_sizes = ", ".join(
        str(1 << bit) for bit in reversed(range(max_length.bit_length()))
    )
    return F.aggregate(F.expr(f"array({step_sizes})"), F.lit(0), advance)
