"""Bracket orders on news signals: every entry comes with a take-profit and a stop-loss."""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.orders import (
    BRACKET_STOP,
    BRACKET_TARGET,
    lookup_by_side,
    score_to_side,
    size_by_cash,
)
from tickloom.operators.scaling.tasks import Columns, as_lists, map_groups

BUDGET = 100_000.0
CASH_AT_RISK = 0.5

_LOTS_SCHEMA = """entry_date date, side string, quantity double, entry_price double, exit_date date,
    exit_price double, exit_reason string"""


def propose_brackets(
    signals: DataFrame, budget: float = BUDGET, cash_at_risk: float = CASH_AT_RISK
) -> DataFrame:
    """Propose a bracket order at the open of each bar with a signal, sized from the initial budget."""
    price = F.col("open_price")
    entries = signals.filter(F.col("signal") != 0).withColumn(
        "side", score_to_side(F.col("signal"))
    )
    return entries.select(
        "symbol",
        "bar_date",
        "headline_count",
        "probability",
        "side",
        size_by_cash(budget * cash_at_risk, price).alias("quantity"),
        (lookup_by_side(BRACKET_TARGET) * price).alias("take_profit"),
        (lookup_by_side(BRACKET_STOP) * price).alias("stop_loss"),
    )


@dataclass
class _Lot:
    entry_row: int
    side: str
    quantity: float
    entry_price: float
    exit_row: int | None = None
    exit_price: float | None = None
    exit_reason: str = "open"

    @property
    def sign(self) -> int:
        return 1 if self.side == "buy" else -1

    def close(self, row_index: int, price: float, reason: str) -> float:
        """Record the exit and return its signed cash flow."""
        self.exit_row, self.exit_price, self.exit_reason = row_index, price, reason
        return self.sign * self.quantity * price

    def triggered(
        self, open_price: float, high: float, low: float
    ) -> tuple[float, str] | None:
        """Return the exit price and reason if the bar hits the stop or target. A gap fills at the open."""
        stop = BRACKET_STOP[self.side] * self.entry_price
        target = BRACKET_TARGET[self.side] * self.entry_price
        worst_price, best_price = (low, high) if self.sign > 0 else (high, low)
        for overshoot, price, reason in (
            (stop - open_price, open_price, "stop"),
            (open_price - target, open_price, "target"),
            (stop - worst_price, stop, "stop"),
            (best_price - target, target, "target"),
        ):
            if self.sign * overshoot >= 0:
                return price, reason
        return None


def bracket_lots(
    signals: DataFrame, budget: float = BUDGET, cash_at_risk: float = CASH_AT_RISK
) -> DataFrame:
    """Trade each stock's signals with a separate budget and return one row per opened lot.

    A signal closes lots on the opposite side and opens a new one at the bar's open. Its size depends on
    the cash balance after earlier exits, so each stock's bars are processed sequentially.
    """

    def simulate_stock(stock: pa.Table) -> Columns:
        stock = stock.sort_by("bar_date")
        bars = zip(*as_lists(stock, *input_columns))
        cash, lots, open_lots = budget, [], []
        for row_index, (signal, open_price, high, low) in enumerate(bars):
            new_lots = []
            if signal and cash > open_price:
                quantity = round(cash_at_risk * cash / open_price, 0)
                for lot in open_lots:
                    cash += (
                        lot.close(row_index, open_price, "flip")
                        if lot.sign != signal
                        else 0.0
                    )
                cash -= signal * quantity * open_price
                new_lots.append(
                    _Lot(
                        row_index, "buy" if signal > 0 else "sell", quantity, open_price
                    )
                )
            for lot in open_lots:
                if lot.exit_row is None and (
                    fill := lot.triggered(open_price, high, low)
                ):
                    cash += lot.close(row_index, *fill)
            open_lots = [lot for lot in open_lots if lot.exit_row is None] + new_lots
            lots += new_lots
        columns = {
            name: [getattr(lot, name) for lot in lots] for name in _Lot.__annotations__
        }
        for phase in ("entry", "exit"):
            columns[f"{phase}_date"] = stock["bar_date"].take(
                pa.array(columns[f"{phase}_row"], "int64")
            )
        return columns

    input_columns = ("signal", "open_price", "high_price", "low_price")
    return map_groups(
        signals.select("symbol", "bar_date", *input_columns),
        ["symbol"],
        simulate_stock,
        _LOTS_SCHEMA,
    )


def order_events(lots: DataFrame) -> DataFrame:
    """Expand lots into broker-style order events: entries, exit fills and cancelled bracket legs."""
    reason, side = F.col("exit_reason"), F.col("side")
    closing_side = F.when(side == "buy", "sell").otherwise("buy")

    def build_event(
        condition: Column, phase: str, order_type: str, status: Column
    ) -> Column:
        is_filled = status == "fill"
        fields = F.struct(
            F.col(f"{phase}_date").alias("event_date"),
            (side if phase == "entry" else closing_side).alias("side"),
            F.lit(order_type).alias("order_type"),
            status.alias("status"),
            F.when(is_filled, F.col(f"{phase}_price")).alias("price"),
            F.when(is_filled, F.col("quantity")).alias("filled_quantity"),
        )
        return F.when(condition, fields)

    def get_leg_status(fill_reason: str) -> Column:
        return F.when(reason == fill_reason, "fill").otherwise("canceled")

    events = F.array(
        build_event(F.lit(True), "entry", "market", F.lit("new")),
        build_event(F.lit(True), "entry", "market", F.lit("fill")),
        build_event(reason != "open", "exit", "limit", get_leg_status("target")),
        build_event(reason != "open", "exit", "stop", get_leg_status("stop")),
        build_event(reason == "flip", "exit", "market", F.lit("new")),
        build_event(reason == "flip", "exit", "market", F.lit("fill")),
    )
    exploded_events = F.posexplode(F.array_compact(events)).alias("step", "event")
    return lots.select("symbol", "entry_date", exploded_events).select(
        "symbol", "entry_date", "step", "event.*"
    )
