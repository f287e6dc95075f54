"""Order sides, stop-loss and take-profit levels, and position sizing."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickloom.functions.numeric import finite_or_null

SIDES = ("buy", "sell")
STARTING_BALANCE = 10_000.0
COMMISSION_RATE = 0.001

# Stop-loss of a bot order, as a multiple of its price.
BOT_STOP = {"buy": 0.98, "sell": 1.02}
# Take-profit and stop-loss of a bracket order, as multiples of its entry price.
BRACKET_TARGET = {"buy": 1.2, "sell": 0.8}
BRACKET_STOP = {"buy": 0.95, "sell": 1.05}


def score_to_side(score: Column, threshold: float = 0.0) -> Column:
    """Map a score to ``buy`` above ``threshold``, ``sell`` below ``-threshold``, otherwise ``hold``."""
    return (
        F.when(score > threshold, "buy")
        .when(score < -threshold, "sell")
        .otherwise("hold")
    )


def lookup_by_side(values: dict[str, float]) -> Column:
    """Look up the value for the row's ``side``; null for ``hold``."""
    side = F.col("side")
    return F.when(side == "buy", values["buy"]).when(side == "sell", values["sell"])


def size_by_stop(
    price: Column,
    stop: Column,
    balance: float,
    risk: float = 0.01,
    max_weight: float = 0.1,
    literal_cap: bool = False,
) -> Column:
    """Size a position to lose the fraction ``risk`` of the balance at the stop price.

    Notional value is capped at ``balance * max_weight``. With ``literal_cap``, that cap applies to
    the number of units instead, regardless of price.
    """
    units = F.try_divide(F.lit(balance * risk), F.abs(price - stop))
    cap = F.lit(balance * max_weight)
    return F.when(stop.isNotNull(), F.least(units, cap if literal_cap else cap / price))


def size_by_volatility(
    risk_budget: Column, volatility: Column, price: Column, max_shares: Column
) -> Column:
    """Size a position in whole shares to a daily volatility budget, up to ``max_shares``; null if undefined."""
    shares = finite_or_null(F.try_divide(risk_budget, volatility * price))
    return F.when(shares.isNotNull(), F.least(F.floor(shares), max_shares))


def size_by_cash(cash: float, price: Column) -> Column:
    """Return the number of shares ``cash`` buys, rounded to the nearest integer with ties to even."""
    return F.rint(cash / price)
