"""Stock positions, costs and daily values derived from portfolio trade reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.numeric import is_positive, null_to_zero
from tickloom.functions.orders import COMMISSION_RATE
from tickloom.functions.series import STOCK_SERIES, Series
from tickloom.functions.times import explode_range, utc_day
from tickloom.operators.scaling.blocks import Blocks
from tickloom.operators.scaling.joins import join_as_of, lookup, disable_broadcast
from tickloom.session import materialize

HOLDING_KEYS = ("portfolio_id", "symbol")
REPORT_SERIES = Series(HOLDING_KEYS, ("reported_at", "report_id"))

_CALENDAR = Series((), ("bar_date",))


def signed_quantity() -> Column:
    """Return the signed order quantity: positive for a buy, negative for a sell."""
    return F.when(F.col("order_type") == "BUY", F.col("quantity")).otherwise(
        -F.col("quantity")
    )


def stock_trades(reports: DataFrame) -> DataFrame:
    """Filter to buys and sells with a positive quantity, adding the signed ``change`` and the UTC date."""
    trades = reports.filter(
        F.col("order_type").isin("BUY", "SELL") & (F.col("quantity") > 0)
    )
    return trades.withColumns(
        {"change": signed_quantity(), "bar_date": utc_day("reported_at")}
    )


def final_positions(trades: DataFrame) -> DataFrame:
    """Return the net ``shares`` per portfolio and symbol."""
    return trades.groupBy(*HOLDING_KEYS).agg(F.sum("change").alias("shares"))


def running_positions(
    trades: DataFrame, bars: DataFrame, commission_rate: float = COMMISSION_RATE
) -> DataFrame:
    """Return each trade with its resulting position, commission at the last known close and cumulative cost."""
    cost = commission_rate * F.col("quantity") * F.col("close_price")
    trade_costs = join_as_of(trades, bars, STOCK_SERIES, "close_price").select(
        *REPORT_SERIES.keys, *REPORT_SERIES.order, "change", cost.alias("cost")
    )
    return (
        Blocks.plan(trades, REPORT_SERIES)
        .with_running_sums(
            trade_costs, {"shares": F.col("change"), "total_cost": F.col("cost")}
        )
        .select("report_id", *HOLDING_KEYS, "shares", "cost", "total_cost")
    )


def with_market_impact(
    orders: DataFrame, returns: DataFrame, coefficient: float = 0.1
) -> DataFrame:
    """Add the square-root price ``impact`` of each order's ``quantity``, and the impact-adjusted quantity."""
    liquidity = returns.groupBy("symbol").agg(
        F.avg("volume").alias("average_volume"),
        F.stddev_samp("ret").alias("volatility"),
    )
    impact = (
        coefficient
        * F.col("volatility")
        * F.sqrt(F.try_divide("quantity", "average_volume"))
    )
    return (
        lookup(orders, liquidity, "symbol", "left")
        .withColumn("impact", impact)
        .withColumn("adjusted_quantity", F.col("quantity") * (1 - F.col("impact")))
    )


def daily_values(
    portfolios: DataFrame, trades: DataFrame, bars: DataFrame
) -> DataFrame:
    """Return each portfolio's cash, holdings value and equity for every trading day from its first trade.

    Trading days are indexed. Closes, positions and cash are each forward-filled from one change
    to the next, which avoids a cross join with the calendar. Joining on both symbol and day
    spreads a widely held stock across partitions, reducing skew.
    """
    closes = materialize(bars.select("symbol", "bar_date", "close_price"))
    calendar = materialize(
        closes.select("bar_date").distinct().withColumn("day", _CALENDAR.index())
    )
    day_count = calendar.count()

    def forward_fill(
        df: DataFrame, *keys: str, cumulative_column: str | None = None
    ) -> DataFrame:
        day_series = Series(keys, ("day",))
        columns = {"until": F.coalesce(day_series.lead("day"), F.lit(day_count)) - 1}
        if cumulative_column:
            columns[cumulative_column] = F.sum(cumulative_column).over(
                day_series.so_far
            )
        intervals = df.withColumns(columns)
        return intervals.withColumn(
            "day", explode_range(F.col("day"), F.col("until"))
        ).drop("until")

    has_price = is_positive("price")
    daily_trades = trades.groupBy(*HOLDING_KEYS, "bar_date").agg(
        F.sum("change").alias("shares"),
        F.sum(F.when(has_price, F.col("change") * F.col("price")).otherwise(0.0)).alias(
            "paid"
        ),
        F.sum(F.when(has_price, 0).otherwise(F.col("change"))).alias("unpriced"),
    )
    priced_trades = join_as_of(
        daily_trades, closes, STOCK_SERIES, "close_price"
    ).withColumns(
        {
            "paid": F.col("paid") + F.col("unpriced") * null_to_zero("close_price"),
            "bar_date": F.date_sub("bar_date", 1),
        }
    )
    flows = materialize(
        join_as_of(priced_trades, calendar, _CALENDAR, "day")
        .groupBy(*HOLDING_KEYS, null_to_zero(F.col("day") + 1).alias("day"))
        .agg(F.sum("shares").alias("shares"), F.sum("paid").alias("paid"))
    )

    filled_closes = forward_fill(
        closes.join(F.broadcast(calendar), "bar_date"), "symbol"
    )
    holdings = (
        forward_fill(flows, *HOLDING_KEYS, cumulative_column="shares")
        .filter(F.col("shares") != 0)
        .transform(lookup, disable_broadcast(filled_closes), ["symbol", "day"])
        .groupBy("portfolio_id", "day")
        .agg(F.sum(F.col("shares") * F.col("close_price")).alias("holdings_value"))
    )
    net_outflows = flows.groupBy("portfolio_id", "day").agg(F.sum("paid").alias("paid"))
    cash = F.col("initial_capital") - F.col("paid")
    return (
        forward_fill(
            net_outflows.join(portfolios, "portfolio_id"),
            "portfolio_id",
            cumulative_column="paid",
        )
        .join(disable_broadcast(holdings), ["portfolio_id", "day"], "left")
        .join(F.broadcast(calendar), "day")
        .select(
            "portfolio_id",
            "bar_date",
            cash.alias("cash"),
            null_to_zero("holdings_value").alias("holdings_value"),
            (cash + null_to_zero("holdings_value")).alias("equity"),
        )
    )
