"""Parameter searches with candidates stored as rows: seeded random search and per-market grid search."""

import math
import random
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import batched, product

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType
from pyspark.sql.udtf import AnalyzeArgument, AnalyzeResult

from tickloom.functions.numeric import TOLERANCE, null_to_zero
from tickloom.functions.series import MARKET_SERIES
from tickloom.operators.backtesting.backtest import backtest
from tickloom.operators.backtesting.search import CANDIDATES_PER_BATCH, with_best
from tickloom.operators.backtesting.strategies import Strategy
from tickloom.operators.backtesting.sweeps import Rule, sweep
from tickloom.operators.scaling.joins import union_all
from tickloom.session import materialize

# Number of evenly spaced values that a float parameter is sampled from.
_FLOAT_STEPS = 2**32


@dataclass(frozen=True)
class ParameterBounds:
    """A strategy and an inclusive range per parameter. A range is integer-valued if both bounds are integers.

    The strategy is a ``sweeps`` rule, which reads the close and any additional ``columns``. It may also be a
    ``Strategy`` class, at the cost of one pass over the bars per 64 candidates.
    """

    strategy: Rule | type[Strategy]
    ranges: Mapping[str, tuple[float, float]]
    columns: Sequence[str] = ()

    def __post_init__(self) -> None:
        if not self.ranges or not all(
            -math.inf < low <= high < math.inf for low, high in self.ranges.values()
        ):
            raise ValueError(
                "a search needs parameters, each with finite bounds in ascending order"
            )

    def sample(self, count: int, seed: int) -> list[dict[str, float]]:
        """Uniformly sample ``count`` distinct parameter sets, or all if fewer exist. A larger count extends the same sample."""
        if count < 1:
            raise ValueError("a search needs at least one candidate")
        rng, samples = random.Random(seed), {}
        sizes = [_range_size(*bounds) for bounds in self.ranges.values()]
        while len(samples) < min(count, math.prod(sizes)):
            steps = tuple(map(rng.randrange, sizes))
            samples[steps] = {
                name: _value_at_step(*bounds, step)
                for (name, bounds), step in zip(self.ranges.items(), steps)
            }
        return list(samples.values())


def _parameter_type(low: float, high: float) -> pa.DataType:
    if not isinstance(high - low, int):
        return pa.float64()
    return pa.int32() if max(-low, high) < 2**31 else pa.int64()


def _range_size(low: float, high: float) -> int:
    return (
        int(high - low) + 1
        if isinstance(high - low, int) or low == high
        else _FLOAT_STEPS
    )


def _value_at_step(low: float, high: float, step: int) -> float:
    return (
        low + step
        if isinstance(high - low, int)
        else min(low + (high - low) * step / (_FLOAT_STEPS - 1), float(high))
    )


def search_bounds(
    bars: DataFrame, bounds: ParameterBounds, count: int, seed: int
) -> DataFrame:
    """Return each sampled ``candidate`` with its parameters and mean return across markets, flagging the best (first on ties)."""
    param_sets = bounds.sample(count, seed)
    arrow_schema = pa.schema(
        {"candidate": pa.int32()}
        | {name: _parameter_type(*limits) for name, limits in bounds.ranges.items()}
    )
    candidate_rows = [
        {"candidate": index, **params} for index, params in enumerate(param_sets)
    ]
    candidates = bars.sparkSession.createDataFrame(
        pa.Table.from_pylist(candidate_rows, arrow_schema)
    )
    if isinstance(bounds.strategy, type):
        named_strategies = (
            (str(index), bounds.strategy(**params))
            for index, params in enumerate(param_sets)
        )
        batch_results = (
            backtest(bars, MARKET_SERIES, dict(batch))
            for batch in batched(named_strategies, CANDIDATES_PER_BATCH)
        )
        scores = union_all(
            materialize(_aggregate_over_markets(df, F.col("strategy").cast("int")))
            for df in batch_results
        )
    else:
        scores = _aggregate_over_markets(
            sweep(bars, bounds.strategy, candidates, bounds.columns), F.col("candidate")
        )
    scored = candidates.join(scores, "candidate", "left")
    counts = {name: null_to_zero(name) for name in ("market_count", "trade_count")}
    return with_best(
        scored.withColumns(counts), "mean_return_pct", lambda best, score: best == score
    )


def _aggregate_over_markets(results: DataFrame, candidate: Column) -> DataFrame:
    """Aggregate results per candidate. Returns are summed as decimals where they fit, so ties do not depend on task order."""
    decimal_return = F.col("return_pct").try_cast("decimal(38, 15)")
    exact_mean = F.when(
        F.count(decimal_return) == F.count("*"),
        F.try_sum(decimal_return).cast("double") / F.count("*"),
    )
    return results.groupBy(candidate.alias("candidate")).agg(
        F.count("*").alias("market_count"),
        F.coalesce(exact_mean, F.avg("return_pct")).alias("mean_return_pct"),
        F.sum("trade_count").alias("trade_count"),
    )


class ParameterGrid:
    """The ``parameter_grid(name => array, ...)`` UDTF, which returns the Cartesian product of the arrays.

    The output has one column per argument and a ``candidate`` index, with the last argument varying fastest.
    A null or empty array produces no rows.
    """

    @staticmethod
    def analyze(**choices: AnalyzeArgument) -> AnalyzeResult:
        if not choices or not all(
            isinstance(choice.dataType, ArrayType) for choice in choices.values()
        ):
            raise ValueError("parameter_grid takes named arrays")
        fields = [
            StructField(name, choice.dataType.elementType)
            for name, choice in choices.items()
        ]
        return AnalyzeResult(
            StructType([StructField("candidate", IntegerType()), *fields])
        )

    def eval(self, **choices: list | None) -> Iterator[tuple]:
        combinations = product(*(values or [] for values in choices.values()))
        yield from ((index, *values) for index, values in enumerate(combinations))


def register_parameter_grid(spark: SparkSession) -> None:
    """Register the ``parameter_grid`` UDTF so that SQL queries can call it per row in a lateral join."""
    spark.udtf.register("parameter_grid", F.udtf(ParameterGrid, useArrow=True))


def search_per_market(
    bars: DataFrame, rule: Rule, choices: DataFrame, columns: Sequence[str] = ()
) -> DataFrame:
    """Backtest every combination of each market's ``choices``, flagging the best per market (first on ties).

    ``choices`` has one row per market, with an array of values for each of the rule's parameters.
    """
    spark = bars.sparkSession
    param_names = choices.drop(*MARKET_SERIES.keys).columns
    register_parameter_grid(spark)
    arguments = ", ".join(f"{name} => market.{name}" for name in param_names)
    query = f"SELECT venue, symbol, grid.* FROM {{choices}} market, LATERAL parameter_grid({arguments}) grid"
    results = sweep(bars, rule, spark.sql(query, choices=choices), columns)
    return with_best(
        results,
        "return_pct",
        lambda best, score: (best == score) | (best - score <= TOLERANCE),
        *MARKET_SERIES.keys,
    )
