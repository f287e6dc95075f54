"""Maximum Sharpe ratio weighting of baskets, the markets that an account trades on one venue."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.orders import score_to_side
from tickloom.functions.series import MARKET_SERIES
from tickloom.operators.backtesting.backtest import backtest
from tickloom.operators.backtesting.strategies import BUILT_IN_STRATEGIES
from tickloom.operators.portfolios.panels import Panel, map_panels
from tickloom.operators.portfolios.weights import max_sharpe_of
from tickloom.operators.prices.bars import (
    RECENT_BARS,
    last_n_bars,
    pack_series,
    trim,
    with_returns,
)
from tickloom.operators.scaling.joins import fan_out_join, lookup
from tickloom.operators.scaling.tasks import Columns
from tickloom.session import materialize_all

BASKET_KEYS = ("account_id", "venue")


def _packed_returns(bars: DataFrame, *columns: str) -> DataFrame:
    return pack_series(
        with_returns(bars, MARKET_SERIES).filter(F.col("ret").isNotNull()),
        MARKET_SERIES,
        "ret",
        *columns
    )


def map_baskets(
    traded_markets: DataFrame,
    histories: DataFrame,
    func: Callable[[Panel], Columns],
    schema: str,
    packed_columns: Sequence[str] = ("ret",),
    extra_keys: Sequence[str] = (),
) -> DataFrame:
    """Run ``map_panels`` on ``traded_markets``, grouped by basket and ``extra_keys``.

    An account may trade any number of markets, so baskets with too many members to form a panel
    are filtered out by count before the histories are joined. For the remaining baskets,
    ``packed_columns`` are trimmed to the time range that all members cover.
    """
    basket_keys = [*BASKET_KEYS, *extra_keys]
    market_keys = [*MARKET_SERIES.keys, *extra_keys]
    traded_markets, histories = materialize_all(traded_markets, histories)
    extents = {
        "length": F.size("times"),
        "first": F.get("times", 0),
        "last": F.element_at("times", -1),
    }
    viable_baskets = (
        lookup(
            traded_markets,
            histories.withColumns(extents).select(*market_keys, *extents),
            market_keys,
        )
        .groupBy(*basket_keys)
        .agg(
            F.max("first").alias("first"),
            F.min("last").alias("last"),
            (F.count("*") < F.min("length")).alias("viable"),
        )
        .filter("viable")
    )
    members = fan_out_join(
        lookup(traded_markets, viable_baskets, basket_keys), histories, market_keys
    )
    return map_panels(
        trim(members, "first", "last", *packed_columns), basket_keys, func, schema
    )


def weighted_backtest(bars: DataFrame, traded_markets: DataFrame) -> DataFrame:
    """Return each basket's markets with their mean strategy return, weight and weighted basket return.

    ``traded_markets`` has one row per account and market.
    """

    def compute_weighted_return(panel: Panel) -> Columns:
        optimum = max_sharpe_of(panel.returns)
        mean_returns = panel.members["mean_return_pct"].to_numpy()
        return {
            "symbol": panel.symbols,
            "mean_return_pct": mean_returns,
            "weight": optimum.weight,
            "sharpe": optimum.sharpe,
            "portfolio_return_pct": optimum.weight @ mean_returns,
        }

    results_by_market = backtest(bars, MARKET_SERIES, BUILT_IN_STRATEGIES).groupBy(
        *MARKET_SERIES.keys
    )
    market_means = results_by_market.agg(F.avg("return_pct").alias("mean_return_pct"))
    markets = _packed_returns(bars).join(market_means, list(MARKET_SERIES.keys))
    schema = """symbol string, mean_return_pct double, weight double, sharpe double,
        portfolio_return_pct double"""
    return map_baskets(traded_markets, markets, compute_weighted_return, schema)


def rebalance_orders(
    bars: DataFrame, holdings: DataFrame, lookback: int = RECENT_BARS
) -> DataFrame:
    """Build orders that rebalance each basket's ``quantity`` to the max-Sharpe weights of the latest bars."""

    def compute_target_weights(panel: Panel) -> Columns:
        optimum = max_sharpe_of(panel.returns)
        quantity = panel.members["quantity"].to_numpy()
        price = panel.members["last_close"].to_numpy()
        return {
            "symbol": panel.symbols,
            "quantity": quantity,
            "last_close": price,
            "basket_value": (quantity * price).sum(),
            "sharpe": optimum.sharpe,
            "weight": optimum.weight,
        }

    markets = (
        _packed_returns(last_n_bars(bars, MARKET_SERIES, lookback), "close_price")
        .withColumn("last_close", F.element_at("close_price", -1))
        .drop("close_price")
    )
    schema = """symbol string, quantity double, last_close double, basket_value double,
        sharpe double, weight double"""
    target_quantity = F.col("weight") * F.col("basket_value") / F.col("last_close")
    return (
        map_baskets(holdings, markets, compute_target_weights, schema)
        .withColumn("order_amount", target_quantity - F.col("quantity"))
        .withColumn("side", score_to_side(F.col("order_amount")))
    )
