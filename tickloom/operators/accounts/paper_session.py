"""Paper trading: each cycle, an account re-optimises its weights and rebalances towards them."""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from tickloom.functions.orders import STARTING_BALANCE, score_to_side
from tickloom.functions.series import MARKET_SERIES
from tickloom.functions.times import HOUR_MS, explode_range
from tickloom.operators.accounts.ledger import ACCOUNT_MARKET_KEYS
from tickloom.operators.portfolios.panels import Panel
from tickloom.operators.portfolios.weights import max_sharpe_of, max_shrunk_sharpe
from tickloom.operators.prices.bars import RECENT_BARS, pack_series, with_returns
from tickloom.operators.scaling.joins import fan_out_join, lookup, union_all
from tickloom.operators.scaling.tasks import (
    Columns,
    as_lists,
    map_groups,
    repartition_by_keys,
)
from tickloom.session import materialize_all

# Orders with a notional value below this are skipped.
_MIN_ORDER_SIZE = 0.01
_BASKET_KEYS = ("account_id", "venue", "cycle")
_OUTCOME_COLUMNS = ("units", "holding", "cash", "account_value")


def cycle_targets(
    orders: DataFrame,
    bars: DataFrame,
    cycle_hours: int,
    lookback_hours: int = RECENT_BARS,
) -> DataFrame:
    """Return the max-Sharpe ``weight``, its ``basis`` and the latest ``price`` per account, cycle and market.

    An account's session spans its first to last order request and covers the markets it requested.
    Each cycle uses only bars that closed in the preceding ``lookback_hours``. The basis is the
    ``sample`` covariance if a venue's markets have more overlapping hours than there are markets, otherwise a
    ``shrunk`` estimate; a market with fewer than two returns gets ``no_bars`` and a null weight. Weights do not
    depend on earlier trades, so all cycles are optimised in parallel. A venue's markets are always optimised
    together, so memory usage scales with markets times hours.
    """
    cycle_ms = cycle_hours * HOUR_MS
    order_cycle = F.unix_millis("placed_at") / cycle_ms
    sessions = orders.groupBy("account_id").agg(
        F.floor(F.min(order_cycle)).alias("first_cycle"),
        F.floor(F.max(order_cycle)).alias("last_cycle"),
    )
    account_markets = lookup(
        orders.select(*ACCOUNT_MARKET_KEYS).distinct(), sessions, "account_id"
    )
    cycles = explode_range(F.col("first_cycle"), F.col("last_cycle")).alias("cycle")
    market_cycles, windows = materialize_all(
        account_markets.select(*ACCOUNT_MARKET_KEYS, cycles),
        _point_in_time_returns(account_markets, bars, cycle_ms, lookback_hours),
    )
    join_keys = [*MARKET_SERIES.keys, "cycle"]
    schema = "symbol string, weight double, basis string, price double"
    weighted = map_groups(
        fan_out_join(market_cycles, windows, join_keys),
        _BASKET_KEYS,
        _optimise_weights,
        schema,
    )
    unpriced = lookup(
        market_cycles, windows.select(*join_keys), join_keys, "left_anti"
    ).withColumn("basis", F.lit("no_bars"))
    cycle_time = F.timestamp_millis(F.col("cycle") * cycle_ms).alias("cycle_time")
    return union_all([weighted, unpriced]).select(
        "account_id", cycle_time, *MARKET_SERIES.keys, "weight", "basis", "price"
    )


def _point_in_time_returns(
    account_markets: DataFrame, bars: DataFrame, cycle_ms: int, lookback_hours: int
) -> DataFrame:
    """Return the packed returns and latest ``price`` for each market and cycle in its requested range."""
    cycle_ranges = account_markets.groupBy(*MARKET_SERIES.keys).agg(
        F.min("first_cycle").alias("first_cycle"),
        F.max("last_cycle").alias("last_cycle"),
    )
    close_ms = F.unix_millis("bar_time") + HOUR_MS
    visible_from = F.greatest(F.ceil(close_ms / cycle_ms), "first_cycle")
    visible_until = F.least(
        F.ceil((close_ms + lookback_hours * HOUR_MS) / cycle_ms) - 1, "last_cycle"
    )
    cycle_returns = (
        with_returns(bars, MARKET_SERIES)
        .where(F.col("ret").isNotNull())
        .join(cycle_ranges, list(MARKET_SERIES.keys))
        .withColumn("cycle", explode_range(visible_from, visible_until))
    )
    packed = pack_series(
        cycle_returns, MARKET_SERIES.per("cycle"), "ret", "close_price"
    ).where(F.size("times") >= 2)
    return packed.withColumn("price", F.element_at("close_price", -1)).drop(
        "close_price"
    )


def _optimise_weights(members: pa.Table) -> Columns:
    """Compute max-Sharpe weights for one basket. The shrinkage fallback fills missing hours with zero returns."""
    members = members.sort_by("symbol")
    if panel := Panel.align(members):
        basis = "sample"
        weight = max_sharpe_of(panel.returns).weight
    else:
        hours, hour_indices = np.unique(
            pc.list_flatten(members["times"]).to_numpy().astype("M8[h]"),
            return_inverse=True,
        )
        returns = np.zeros((len(hours), members.num_rows))
        packed_returns = members["ret"]
        np.add.at(
            returns,
            (hour_indices, pc.list_parent_indices(packed_returns).to_numpy()),
            pc.list_flatten(packed_returns).to_numpy(),
        )
        basis = "shrunk"
        weight = max_shrunk_sharpe(returns)
    return {
        "symbol": members["symbol"],
        "weight": weight,
        "basis": basis,
        "price": members["price"],
    }


def rebalance_to_targets(
    targets: DataFrame, starting_cash: float = STARTING_BALANCE
) -> DataFrame:
    """Add the order, resulting holding, and account cash and value for each cycle and market.

    Cash and the value of holdings with a target are split equally across the cycle's venues. Sells
    execute first, and buys are capped at the remaining cash. Holdings in markets without a
    target are left unchanged and valued at their last known price. Tasks stream the sorted rows and
    hold one Arrow batch of complete cycles in memory at a time.
    """
    schema = targets.withColumns(dict.fromkeys(_OUTCOME_COLUMNS, F.lit(0.0))).schema
    arrow_schema = to_arrow_schema(schema)

    def rebalance_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        account = None
        for batch, offsets in _align_batches_to_cycles(batches):
            account_ids, *market_keys, weights, prices = as_lists(
                batch, *ACCOUNT_MARKET_KEYS, "weight", "price"
            )
            markets = list(zip(*market_keys))
            outcome = np.empty((len(_OUTCOME_COLUMNS), len(batch)))
            for start, stop in pairwise(offsets):
                if account is None or account.account_id != account_ids[start]:
                    account = _Account(account_ids[start], starting_cash)
                cycle_outcome = account.trade(
                    markets[start:stop], weights[start:stop], prices[start:stop]
                )
                for column, values in zip(outcome, cycle_outcome):
                    column[start:stop] = values
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, *outcome], schema=arrow_schema
            )

    sorted_targets = repartition_by_keys(targets, "account_id").sortWithinPartitions(
        "account_id", "cycle_time", *MARKET_SERIES.keys
    )
    return sorted_targets.mapInArrow(rebalance_partition, schema).select(
        *targets.columns,
        score_to_side(F.col("units")).alias("side"),
        F.abs("units").alias("amount"),
        "holding",
        "cash",
        "account_value",
    )


def _align_batches_to_cycles(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, list[int]]]:
    """Rebatch sorted rows so that no account's cycle is split, yielding each batch with its cycle offsets."""
    pending = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*pending, batch])
        account_ids, times = (
            rows[name].to_numpy() for name in ("account_id", "cycle_time")
        )
        offsets = [
            0,
            *(
                np.flatnonzero(
                    (account_ids[1:] != account_ids[:-1]) | (times[1:] != times[:-1])
                )
                + 1
            ).tolist(),
        ]
        pending = [rows[offsets[-1] :]]
        if offsets[-1]:
            yield rows[: offsets[-1]], offsets
    yield from ((rows, [0, len(rows)]) for rows in pending)


class _Account:
    """Account state: the cash balance, plus the units held and their last known value per market."""

    def __init__(self, account_id: int, cash: float):
        self.account_id = account_id
        self._cash = cash
        self._held = defaultdict(float)
        self._worth = {}

    def trade(
        self, markets: list[tuple[str, str]], weights: list[float], prices: list[float]
    ) -> tuple:
        """Run one cycle and return the values for ``_OUTCOME_COLUMNS``. A NaN weight means no target."""
        holdings, units = self._held, [0.0] * len(markets)
        target_indices = [
            i for i, weight in enumerate(weights) if not math.isnan(weight)
        ]
        funds = self._cash + sum(
            holdings[markets[i]] * prices[i] for i in target_indices
        )
        venue_count = len({markets[i][0] for i in target_indices})
        deltas = {
            i: weights[i] * funds / venue_count / prices[i] - holdings[markets[i]]
            for i in target_indices
        }
        for i in sorted(deltas, key=deltas.get):
            market, price = markets[i], prices[i]
            capped_units = min(deltas[i], self._cash / price)
            units[i] = (
                capped_units if abs(capped_units) * price >= _MIN_ORDER_SIZE else 0.0
            )
            self._cash = max(self._cash - units[i] * price, 0.0)
            holdings[market] += units[i]
            self._worth[market] = holdings[market] * price
        return (
            units,
            [holdings[market] for market in markets],
            self._cash,
            self._cash + sum(self._worth.values()),
        )
