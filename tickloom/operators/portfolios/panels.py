"""Return panels: the returns of a group of series, aligned on their shared dates.

A group is a stock portfolio or an account's basket of markets. Spark packs each history once,
joins it to the groups that hold it and shuffles each group to one task, where NumPy does the linear
algebra. A valid group has fewer members than dates, so the number of dates bounds both panel dimensions.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.series import STOCK_SERIES
from tickloom.operators.prices.bars import pack_series, trim
from tickloom.operators.scaling.joins import fan_out_join
from tickloom.operators.scaling.tasks import Columns, map_groups, repartition_by_keys


@dataclass(frozen=True)
class Panel:
    """A group's members sorted by symbol, with a mask of the packed values that fall on shared dates."""

    members: pa.Table
    shared: np.ndarray

    @classmethod
    def align(cls, members: pa.Table) -> "Panel | None":
        """Build a panel from packed members, or return ``None`` unless shared dates outnumber members."""
        members = members.sort_by("symbol")
        times = _flatten(members, "times").to_numpy(zero_copy_only=False)
        _, inverse, member_counts = np.unique(
            times, return_inverse=True, return_counts=True
        )
        is_shared = member_counts == members.num_rows
        return (
            cls(members, is_shared[inverse])
            if is_shared.sum() > members.num_rows
            else None
        )

    @property
    def symbols(self) -> np.ndarray:
        """The members' symbols, ordered by code point."""
        return self.members["symbol"].to_numpy()

    @property
    def times(self) -> pa.Array:
        """The dates shared by all members."""
        times = _flatten(self.members, "times").filter(self.shared)
        return times[: len(times) // self.members.num_rows]

    @property
    def returns(self) -> np.ndarray:
        """The returns, with one row per date and one column per member."""
        return self.values("ret")

    def values(self, name: str) -> np.ndarray:
        """Return a packed column as a matrix with the same shape as ``returns``."""
        return self.arrange(_flatten(self.members, name).to_numpy(zero_copy_only=False))

    def arrange(self, flat_values: np.ndarray) -> np.ndarray:
        """Filter values concatenated in member order to the shared dates and reshape them like ``returns``."""
        return flat_values[self.shared].reshape(self.members.num_rows, -1).T

    def setting(self, name: str):
        """Return the value of a column that is constant across members."""
        return self.members[name][0].as_py()


def _flatten(members: pa.Table, name: str) -> pa.Array:
    return members[name].combine_chunks().flatten()


def centred(returns: np.ndarray) -> np.ndarray:
    """Subtract each member's mean return. The result is exactly 0 for members with constant returns."""
    shifted = returns - returns[..., :1, :]
    return shifted - shifted.mean(axis=-2, keepdims=True)


def covariance(returns: np.ndarray) -> np.ndarray:
    """Compute the members' sample covariance matrix for one panel or a stack of panels."""
    deviations = centred(returns)
    return deviations.swapaxes(-1, -2) @ deviations / (returns.shape[-2] - 1)


def correlation(cov: np.ndarray) -> np.ma.MaskedArray:
    """Compute the Pearson correlation matrix, masking members with zero variance."""
    stddev = np.sqrt(np.diag(cov))
    return np.ma.divide(cov, np.outer(stddev, stddev)).clip(-1.0, 1.0)


def listed_symbols(portfolios: DataFrame, *columns: str) -> DataFrame:
    """Return one row per portfolio and distinct symbol, with ``columns``. Symbols are not normalized."""
    symbol = F.explode(F.array_distinct(F.array_compact("symbols"))).alias("symbol")
    return portfolios.select("portfolio_id", symbol, *columns)


def aligned_returns(portfolios: DataFrame, returns: DataFrame) -> DataFrame:
    """Collect the non-null returns and their symbols for each portfolio and date in its range."""
    non_null_returns = returns.filter(F.col("ret").isNotNull()).select(
        "symbol", "bar_date", "ret"
    )
    return (
        fan_out_join(
            listed_symbols(portfolios, "start_date", "end_date"),
            non_null_returns,
            ["symbol"],
        )
        .filter(F.col("bar_date").between(F.col("start_date"), F.col("end_date")))
        .groupBy("portfolio_id", "bar_date")
        .agg(F.sort_array(F.collect_list(F.struct("symbol", "ret"))).alias("members"))
        .withColumns(
            {"symbols": F.col("members.symbol"), "returns": F.col("members.ret")}
        )
        .drop("members")
    )


def portfolio_members(
    portfolios: DataFrame,
    returns: DataFrame,
    packed_columns: Sequence[str] = ("ret",),
    setting_columns: Sequence[str] = (),
) -> DataFrame:
    """Return each stock's packed history in its portfolio's date range, dropping stocks with no returns in it."""
    histories = pack_series(
        returns.filter(F.col("ret").isNotNull()), STOCK_SERIES, *packed_columns
    )
    symbols = listed_symbols(portfolios, "start_date", "end_date", *setting_columns)
    members = trim(
        fan_out_join(symbols, histories, ["symbol"]),
        "start_date",
        "end_date",
        *packed_columns
    )
    return members.filter(F.size("times") > 0).select(
        "portfolio_id", "symbol", *setting_columns, "times", *packed_columns
    )


def map_panels(
    members: DataFrame,
    keys: Sequence[str],
    func: Callable[[Panel], Columns | None],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to the panel of each group of packed members, skipping groups without one.

    A group needs fewer members than its shortest history has dates to form a panel. Larger groups
    are filtered out before they are loaded into a task's memory.
    """
    group_window = Window.partitionBy(*keys)
    is_viable = F.count("*").over(group_window) < F.min(F.size("times")).over(
        group_window
    )
    candidates = (
        repartition_by_keys(members, *keys)
        .withColumn("possible", is_viable)
        .filter("possible")
    )

    def process_group(group: pa.Table) -> Columns | None:
        panel = Panel.align(group)
        return None if panel is None else func(panel)

    return map_groups(candidates, keys, process_group, schema, partitioned=True)
