"""Hourly mark-to-market valuation and milestone tracking for paper trading accounts.

Hours with a tick are indexed consecutively, so values are forward-filled over a dense index regardless
of gaps in time. Orders and ticks are first aggregated to one row per hour, so the length of every
series is bounded by the calendar.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.numeric import null_to_zero
from tickloom.functions.orders import STARTING_BALANCE
from tickloom.functions.series import MARKET_SERIES, Series
from tickloom.functions.times import HOUR_MS, explode_range, period_start, utc_hour
from tickloom.operators.accounts.ledger import ACCOUNT_MARKET_KEYS, MILESTONE_PCT
from tickloom.operators.prices.ticks import TICKS, select_valid_ticks
from tickloom.operators.scaling.joins import lookup, disable_broadcast, union_all
from tickloom.operators.scaling.tasks import Columns, as_lists, scan_series
from tickloom.session import materialize, materialize_all

_HOURLY_SERIES = Series(("account_id",), ("hour_start",))


def hourly_values(
    executed: DataFrame, raw_ticks: DataFrame, starting_cash: float = STARTING_BALANCE
) -> DataFrame:
    """Return each account's ``total_value`` at the end of every hour with a tick, from its first order on.

    ``executed`` is the output of ``ledger.execute_orders``. Holdings are valued at the market's last price,
    however stale, and at zero before the market's first tick.
    """
    signed_amount = F.when(F.lower("side") == "buy", F.col("amount")).otherwise(
        -F.col("amount")
    )
    units = F.when(F.col("status") == "filled", signed_amount)
    flows, prices = materialize_all(
        executed.groupBy(
            *ACCOUNT_MARKET_KEYS, utc_hour("placed_at").alias("hour_start")
        ).agg(
            F.sum(units).alias("units"), F.sum(units * F.col("price")).alias("spent")
        ),
        select_valid_ticks(raw_ticks)
        .groupBy(
            *MARKET_SERIES.keys,
            period_start(F.col("tick_ms"), HOUR_MS).alias("hour_start")
        )
        .agg(F.max_by("price", F.struct(*TICKS.order)).alias("price")),
    )
    calendar = materialize(_numbered_hours(flows, prices))
    last_slot = F.lit(calendar.filter("has_tick").count() - 1)
    flows, prices = (
        df.join(F.broadcast(calendar), "hour_start") for df in (flows, prices)
    )

    position_series = Series(ACCOUNT_MARKET_KEYS, ("slot", "hour_start"))
    positions = flows.filter("units IS NOT NULL").withColumn(
        "units", F.sum("units").over(position_series.so_far)
    )
    quotes = _forward_fill(
        prices, Series(MARKET_SERIES.keys, ("slot",)), "price", last_slot
    )
    priced = lookup(
        _forward_fill(positions, position_series, "units", last_slot),
        disable_broadcast(quotes),
        [*MARKET_SERIES.keys, "slot"],
    )
    first_slots = flows.groupBy("account_id").agg(F.min("slot").alias("slot"))
    parts = [
        priced.select(
            "account_id", "slot", (F.col("units") * F.col("price")).alias("worth")
        ),
        flows.select("account_id", "slot", "spent"),
        first_slots.withColumn("slot", explode_range(F.col("slot"), last_slot)),
    ]
    total_value = (
        starting_cash - F.sum("spent").over(_HOURLY_SERIES.so_far) + F.col("worth")
    )
    return (
        union_all(parts)
        .groupBy("account_id", "slot")
        .agg(*[null_to_zero(F.sum(name)).alias(name) for name in ("worth", "spent")])
        .join(F.broadcast(calendar.filter("has_tick")), "slot")
        .select("account_id", "hour_start", total_value.alias("total_value"))
    )


def _numbered_hours(flows: DataFrame, prices: DataFrame) -> DataFrame:
    """Return every hour with an order or tick; ``slot`` is the index of the first tick hour at or after it."""
    hours = union_all(
        [flows.select("hour_start"), prices.select("hour_start", "price")]
    )
    preceding_window = Window.orderBy("hour_start").rowsBetween(
        Window.unboundedPreceding, -1
    )
    flagged = hours.groupBy("hour_start").agg((F.count("price") > 0).alias("has_tick"))
    return flagged.withColumn("slot", F.count_if("has_tick").over(preceding_window))


def _forward_fill(
    df: DataFrame, series: Series, value_col: str, last_slot: Column
) -> DataFrame:
    """Forward-fill each row's value across all slots until the next row in the series."""
    intervals = df.withColumn("until", F.coalesce(series.lead("slot") - 1, last_slot))
    return intervals.select(
        *series.keys,
        explode_range(F.col("slot"), F.col("until")).alias("slot"),
        value_col
    )


def with_milestones(
    values: DataFrame,
    starting_cash: float = STARTING_BALANCE,
    min_return: float = MILESTONE_PCT / 100,
) -> DataFrame:
    """Add the ``baseline``, milestone flag and running count; reaching ``min_return`` resets the baseline."""

    def track_milestones(hours: pa.Table) -> Columns:
        baseline = float(starting_cash)
        count = 0
        rows = []
        for value in as_lists(hours, "total_value")[0]:
            is_milestone = (value - baseline) / baseline >= min_return
            count += is_milestone
            rows.append((baseline, is_milestone, count))
            baseline = value if is_milestone else baseline
        return dict(zip(("baseline", "milestone", "milestone_count"), zip(*rows)))

    return scan_series(
        values,
        _HOURLY_SERIES,
        track_milestones,
        "baseline double, milestone boolean, milestone_count bigint",
    )
