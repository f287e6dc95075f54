"""Window expressions over time series partitioned by key."""

from dataclasses import dataclass

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Series:
    """The partition keys and sort columns that define a time series.

    A window processes an entire series in one task, so use this only where the calendar bounds the
    row count: after deduplication a stock has one bar per day and a market one per hour, regardless
    of the raw row count. Ticks, trades and orders are unbounded; see ``operators.scaling.blocks``.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]

    @property
    def time(self) -> str:
        """The name of the leading sort column."""
        return self.order[0]

    @property
    def window(self) -> WindowSpec:
        """The ordered window spec for offset and ranking functions."""
        return Window.partitionBy(*self.keys).orderBy(*self.order)

    @property
    def so_far(self) -> WindowSpec:
        """The expanding window frame, from the first row through the current row."""
        return self.window.rowsBetween(Window.unboundedPreceding, 0)

    @property
    def whole(self) -> WindowSpec:
        """The unbounded window frame, ordered like the other frames so that they share one sort."""
        return self.window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )

    def last(self, window_size: int) -> WindowSpec:
        """Return a rolling window frame of up to ``window_size`` rows ending at the current row."""
        return self.window.rowsBetween(1 - window_size, 0)

    def per(self, *keys: str) -> "Series":
        """Return a series with additional partition keys and the same sort order."""
        return Series((*self.keys, *keys), self.order)

    def index(self) -> Column:
        """Return the zero-based row number."""
        return F.row_number().over(self.window) - 1

    def age(self) -> Column:
        """Return the one-based row number, latest first. Spark applies a filter on it before the shuffle."""
        descending_order = [F.desc(col_name) for col_name in self.order]
        return F.row_number().over(
            Window.partitionBy(*self.keys).orderBy(*descending_order)
        )

    def size(self) -> Column:
        """Return the number of rows in the series."""
        return F.count("*").over(self.whole)

    def lag(self, value: Column | str, offset: int = 1) -> Column:
        """Return the value ``offset`` rows before the current row."""
        return F.lag(value, offset).over(self.window)

    def lead(self, value: Column | str) -> Column:
        """Return the value from the next row."""
        return F.lead(value).over(self.window)

    def mean(self, col_name: str, window_size: int) -> Column:
        """Return the rolling mean over ``window_size`` rows. The column may have leading nulls only."""
        return (
            self._once_full(
                col_name, window_size, F.sum(F.col(col_name).cast("double"))
            )
            / window_size
        )

    def deviation(self, col_name: str, window_size: int) -> Column:
        """Return the rolling sample standard deviation; exactly 0 if all values in the window are equal."""
        return self._once_full(col_name, window_size, F.stddev_samp(col_name))

    def _once_full(self, col_name: str, window_size: int, agg_expr: Column) -> Column:
        return F.when(
            self.lag(col_name, window_size - 1).isNotNull(),
            agg_expr.over(self.last(window_size)),
        )


STOCK_SERIES = Series(("symbol",), ("bar_date",))
MARKET_SERIES = Series(("venue", "symbol"), ("bar_time",))
PORTFOLIO_SERIES = Series(("portfolio_id",), ("bar_date",))
