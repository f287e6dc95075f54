"""Basket backtests under simulated market conditions.

A path is one simulated version of all close prices. Each scaled condition has one path, and the
volatile condition has one per run. Paths are backtested once per market rather than once per basket.
Baskets then regenerate the same factors from each path's initial RNG state, which is cheaper than
shuffling every path.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.series import MARKET_SERIES
from tickloom.functions.splits import derive_seed
from tickloom.operators.backtesting.backtest import backtest
from tickloom.operators.backtesting.strategies import BUILT_IN_STRATEGIES
from tickloom.operators.portfolios.baskets import BASKET_KEYS, map_baskets
from tickloom.operators.portfolios.panels import Panel
from tickloom.operators.portfolios.weights import max_sharpe_weights_of
from tickloom.operators.prices.bars import pack_series, with_returns
from tickloom.operators.scaling.joins import semi_join
from tickloom.operators.scaling.tasks import (
    Columns,
    as_lists,
    as_matrix,
    repartition_by_keys,
)
from tickloom.session import materialize

# Close price multipliers for the deterministic conditions.
SCALED_CONDITIONS = {"normal": 1.0, "bull": 1.2, "bear": 0.8}
VOLATILE_STDDEV = 0.02

_CLOSE_COLUMNS = ("previous_close", "close_price")
# Maximum number of simulated closes a task holds in memory, unless a single path is longer.
_CLOSES_PER_BATCH = 1 << 20
# Size in bytes of each of the two integers that make up an RNG state.
_STATE_BYTES = 16


def close_factors(seed: int, path: int, first_bar: int, count: int) -> np.ndarray:
    """Return a path's close price multipliers for ``count`` bars, starting at ``first_bar``."""
    return _batch_close_factors(
        _initial_rng_states(seed, path + 1), range(path, path + 1), first_bar, count
    )[0]


def _initial_rng_states(seed: int, num_paths: int) -> bytes:
    """Serialize each path's initial RNG state for reuse, as seeding is slower than sampling a history."""
    states = (np.random.PCG64([seed, path]).state["state"] for path in range(num_paths))
    return b"".join(
        state[key].to_bytes(_STATE_BYTES)
        for state in states
        for key in ("state", "inc")
    )


def _batch_close_factors(
    rng_states: bytes, paths: range, first_bar: int, count: int
) -> np.ndarray:
    """Compute ``close_factors`` for a batch of paths, with one row per path.

    The Box-Muller transform takes exactly two draws per bar, so any range of bars can be generated
    independently.
    """
    scales = list(SCALED_CONDITIONS.values())[paths.start : paths.stop]
    draws = np.empty((len(paths) - len(scales), count, 2))
    bit_generator = np.random.PCG64(0)
    rng = np.random.Generator(bit_generator)
    state_template = bit_generator.state
    for path_draws, path in zip(draws, paths[len(scales) :]):
        encoded = rng_states[2 * path * _STATE_BYTES : 2 * (path + 1) * _STATE_BYTES]
        state = {
            "state": int.from_bytes(encoded[:_STATE_BYTES]),
            "inc": int.from_bytes(encoded[_STATE_BYTES:]),
        }
        bit_generator.state = state_template | {"state": state}
        bit_generator.advance(2 * first_bar)
        rng.random(out=path_draws)
    noise = (
        VOLATILE_STDDEV
        * np.sqrt(-2 * np.log1p(-draws[..., 0]))
        * np.cos(2 * np.pi * draws[..., 1])
    )
    return np.concatenate([np.outer(scales, np.ones(count)), 1 + noise])


def _batch_paths(num_paths: int, closes_per_path: int) -> list[range]:
    """Split the path indices into batches of bounded size, given ``closes_per_path``."""
    batch_size = max(1, _CLOSES_PER_BATCH // closes_per_path)
    return [
        range(start, min(start + batch_size, num_paths))
        for start in range(0, num_paths, batch_size)
    ]


def _path_results(markets: DataFrame, num_paths: int) -> DataFrame:
    """Return one row per market, with its mean strategy return on each path in ``results``."""
    series = MARKET_SERIES.per("path")
    closes = F.array_prepend("close_price", F.get("previous_close", 0)).alias(
        "close_price"
    )
    histories = repartition_by_keys(
        markets.select(*MARKET_SERIES.keys, "starts", closes), *MARKET_SERIES.keys
    )
    schema = histories.select(
        *MARKET_SERIES.keys, F.lit(0).alias("path"), "close_price"
    ).schema.toNullable()

    def simulate_paths(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for market in (row for batch in batches for row in batch.to_struct_array()):
            close = market["close_price"].values.to_numpy()
            for path_batch in _batch_paths(num_paths, len(close)):
                simulated = close * _batch_close_factors(
                    market["starts"].as_py(), path_batch, 0, len(close)
                )
                close_lists = pa.ListArray.from_arrays(
                    range(0, simulated.size + 1, len(close)), simulated.ravel()
                )
                key_arrays = [
                    pa.repeat(market[name], len(path_batch))
                    for name in MARKET_SERIES.keys
                ]
                yield pa.record_batch(
                    [*key_arrays, pa.array(path_batch, pa.int32()), close_lists],
                    schema.names,
                )

    sorted_results = F.sort_array(F.collect_list(F.struct("path", "result")))
    return (
        backtest(
            histories.mapInArrow(simulate_paths, schema), series, BUILT_IN_STRATEGIES
        )
        .groupBy(*series.keys)
        .agg(F.avg("return_pct").alias("result"))
        .groupBy(*MARKET_SERIES.keys)
        .agg(sorted_results["result"].alias("results"))
    )


def condition_outcomes(
    bars: DataFrame, traded_markets: DataFrame, runs: int
) -> DataFrame:
    """Compute the outcome of ``baskets.weighted_backtest`` for each basket and path."""
    conditions = [*SCALED_CONDITIONS] + ["volatile"] * runs

    def compute_outcomes(panel: Panel) -> Columns:
        members = panel.members
        rng_states, offsets, histories = as_lists(
            members, "starts", "skipped", "close_price"
        )
        shared_masks = np.split(
            panel.shared, np.cumsum([len(closes) for closes in histories])[:-1]
        )
        (previous, close), results = (
            panel.values(name).T for name in _CLOSE_COLUMNS
        ), as_matrix(members, "results")
        outcomes = []
        for path_batch in _batch_paths(len(conditions), len(panel.shared)):
            returns = np.empty((len(path_batch), *close.shape))
            for member, indices in enumerate(map(np.flatnonzero, shared_masks)):
                factors = _batch_close_factors(
                    rng_states[member],
                    path_batch,
                    offsets[member],
                    int(indices[-1]) + 2,
                )
                simulated_previous = previous[member] * factors.take(indices, axis=1)
                returns[:, member] = (
                    close[member]
                    * factors.take(indices + 1, axis=1)
                    / simulated_previous
                    - 1
                )
            outcomes.append(
                (
                    max_sharpe_weights_of(returns.swapaxes(1, 2))
                    * results[:, path_batch].T
                ).sum(axis=1)
            )
        return {"market_condition": conditions, "outcome": np.concatenate(outcomes)}

    @F.pandas_udf("binary")
    def build_rng_states(seeds: pd.Series) -> pd.Series:
        return pd.Series([_initial_rng_states(seed, len(conditions)) for seed in seeds])

    returns = with_returns(
        semi_join(bars, traded_markets.select(*MARKET_SERIES.keys)), MARKET_SERIES
    )
    packed = pack_series(
        returns.where(F.col("ret").isNotNull()), MARKET_SERIES, *_CLOSE_COLUMNS
    )
    markets = materialize(
        packed.withColumn("starts", build_rng_states(derive_seed(*MARKET_SERIES.keys)))
    )
    backtested = markets.join(
        _path_results(markets, len(conditions)), list(MARKET_SERIES.keys)
    )
    return map_baskets(
        traded_markets,
        backtested,
        compute_outcomes,
        "market_condition string, outcome double",
        _CLOSE_COLUMNS,
    )


def summarize_conditions(outcomes: DataFrame, runs: int) -> DataFrame:
    """Compute outcome statistics per basket and condition. All runs of a scaled condition are identical."""
    return outcomes.groupBy(*BASKET_KEYS, "market_condition").agg(
        F.lit(runs).alias("runs"),
        F.avg("outcome").alias("mean_return"),
        F.stddev_pop("outcome").alias("std_return"),
        F.min("outcome").alias("min_return"),
        F.max("outcome").alias("max_return"),
    )
