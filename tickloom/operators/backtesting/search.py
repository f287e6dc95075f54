"""Strategy parameter searches. All candidates in a batch share one pass over the bars."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import batched, product

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickloom.functions.numeric import TOLERANCE, null_to_false, null_to_zero
from tickloom.functions.series import MARKET_SERIES
from tickloom.operators.backtesting.backtest import (
    backtest,
    balance_history,
    summarize,
    with_signal_array,
)
from tickloom.operators.backtesting.strategies import AverageCross, RsiBands, Strategy
from tickloom.operators.backtesting.walk_forward import WalkForward
from tickloom.operators.scaling.joins import union_all
from tickloom.operators.scaling.tasks import repartition_by_keys
from tickloom.session import materialize

# More candidates than this in one plan make its generated code too large to compile well.
CANDIDATES_PER_BATCH = 64

RSI_PERIODS = (7, 14, 21)
OVERBOUGHT_LEVELS = (70, 75, 80)
OVERSOLD_LEVELS = (20, 25, 30)

Pair = tuple[int, int]


@dataclass(frozen=True)
class Grid:
    """A parameter grid: every combination of ``values`` for a strategy's keyword arguments.

    Ties go to the lowest values, compared in ``tie_break`` order, which defaults to the order of ``values``.
    """

    strategy: Callable[..., Strategy]
    values: Mapping[str, Sequence]
    tie_break: Sequence[str] = ()

    @property
    def settings(self) -> list[dict]:
        """The parameter combinations, in tie-break order."""
        names = list(dict.fromkeys([*self.tie_break, *self.values]))
        return [
            dict(zip(names, combination))
            for combination in product(*(sorted(set(self.values[n])) for n in names))
        ]

    @property
    def candidates(self) -> list[Strategy]:
        """One strategy instance per combination in ``settings``."""
        return [self.strategy(**params) for params in self.settings]

    def table(self, spark: SparkSession) -> DataFrame:
        """Return the grid as a DataFrame with a ``candidate`` index and one column per parameter."""
        rows = [
            F.struct(
                F.lit(index).alias("candidate"),
                *[F.lit(params[name]).alias(name) for name in self.values],
            )
            for index, params in enumerate(self.settings)
        ]
        return spark.range(0, 1, 1, 1).select(F.inline(F.array(*rows)))


def rsi_grid(
    periods: Sequence[int] = RSI_PERIODS,
    overbought: Sequence[int] = OVERBOUGHT_LEVELS,
    oversold: Sequence[int] = OVERSOLD_LEVELS,
) -> Grid:
    """Build the RSI parameter grid. Ties go to the lowest oversold level, then period, then overbought level."""
    values = {"period": periods, "overbought": overbought, "oversold": oversold}
    return Grid(RsiBands, values, tie_break=["oversold"])


def _batch_candidates(candidates: Sequence[Strategy]) -> list[dict[str, Strategy]]:
    named_strategies = (
        (str(index), strategy) for index, strategy in enumerate(candidates)
    )
    return [dict(batch) for batch in batched(named_strategies, CANDIDATES_PER_BATCH)]


def score_candidates(bars: DataFrame, candidates: Sequence[Strategy]) -> DataFrame:
    """Backtest each ``candidate``, indexed in input order, and aggregate its results across markets."""
    bars = repartition_by_keys(bars, *MARKET_SERIES.keys)
    return (
        union_all(
            backtest(bars, MARKET_SERIES, strategies)
            for strategies in _batch_candidates(candidates)
        )
        .groupBy(F.col("strategy").cast("int").alias("candidate"))
        .agg(
            F.count("*").alias("market_count"),
            F.avg("return_pct").alias("mean_return_pct"),
            F.sum("trade_count").alias("trade_count"),
        )
    )


def with_best(
    results: DataFrame,
    score_column: str,
    is_tie: Callable[[Column, Column], Column],
    *keys: str
) -> DataFrame:
    """Add ``is_best``, flagging the first candidate per group that ties the top score according to ``is_tie``."""
    window = Window.partitionBy(*keys)
    has_top_score = null_to_false(
        is_tie(F.max(score_column).over(window), F.col(score_column))
    )
    rank = F.row_number().over(window.orderBy(F.desc("is_best"), "candidate"))
    return results.withColumn("is_best", has_top_score).withColumn("is_best", rank == 1)


def search_grid(bars: DataFrame, grid: Grid, tolerance: float = 0.0) -> DataFrame:
    """Return every grid combination with its mean return across markets, flagging the best.

    Returns within a relative ``tolerance`` of the highest count as ties.
    """

    def is_tie(best: Column, score: Column) -> Column:
        return (score == best) | (best - score <= tolerance * F.abs(best))

    candidates = grid.table(bars.sparkSession)
    scores = candidates.join(
        score_candidates(bars, grid.candidates), "candidate", "left"
    )
    return with_best(scores, "mean_return_pct", is_tie).select(
        *grid.values,
        null_to_zero("market_count").alias("market_count"),
        "mean_return_pct",
        null_to_zero("trade_count").alias("trade_count"),
        "is_best",
    )


def search_per_fold(bars: DataFrame, grid: Grid, folds: WalkForward) -> DataFrame:
    """Return the best in-sample combination and its out-of-sample return for each market and fold.

    Signals are computed over the market's full history; each window is then backtested independently.
    """
    window_series = MARKET_SERIES.per("fold", "is_test", "window_start")
    fold_keys = [*MARKET_SERIES.keys, "fold"]

    def backtest_batch(strategies: dict[str, Strategy]) -> DataFrame:
        fold_bars = repartition_by_keys(
            folds.expand(
                with_signal_array(bars, MARKET_SERIES, strategies), MARKET_SERIES
            ),
            *fold_keys,
        )
        window_start = F.first(MARKET_SERIES.time).over(
            MARKET_SERIES.per("fold", "is_test").so_far
        )
        history = balance_history(
            fold_bars.withColumn("window_start", window_start),
            window_series,
            list(strategies),
        )
        return summarize(history, window_series)

    results = (
        union_all(
            backtest_batch(strategies)
            for strategies in _batch_candidates(grid.candidates)
        )
        .groupBy(*fold_keys, F.col("strategy").cast("int").alias("candidate"))
        .agg(
            F.max_by("window_start", "is_test").alias("test_start"),
            F.min_by("return_pct", "is_test").alias("train_return_pct"),
            F.max_by("return_pct", "is_test").alias("test_return_pct"),
        )
    )
    return (
        with_best(
            results,
            "train_return_pct",
            lambda best, score: best - score <= TOLERANCE,
            *fold_keys,
        )
        .filter("is_best")
        .join(F.broadcast(grid.table(bars.sparkSession)), "candidate")
        .select(
            *fold_keys,
            "test_start",
            *grid.values,
            "train_return_pct",
            "test_return_pct",
        )
    )


def search_average_windows(
    bars: DataFrame, short_bounds: Pair, long_bounds: Pair, refinements: int = 3
) -> DataFrame:
    """Find the best pair of moving-average lengths with a coarse-to-fine grid search.

    Each refinement halves the grid spacing and scores the neighbours of the two best pairs so
    far. Only one score per candidate is collected to the driver.
    """
    if not all(1 <= low <= high for low, high in (short_bounds, long_bounds)):
        raise ValueError("bounds must be positive and in ascending order")
    closes = materialize(
        bars.select(*MARKET_SERIES.keys, MARKET_SERIES.time, "close_price")
    )
    default_pair = (AverageCross().short_window, AverageCross().long_window)
    scores: dict[Pair, float | None] = {}

    def is_in_bounds(pair: Pair) -> bool:
        return all(
            low <= n <= high
            for n, (low, high) in zip(pair, (short_bounds, long_bounds))
        )

    def rank_pairs() -> list[Pair]:
        return sorted(
            filter(is_in_bounds, scores),
            key=lambda pair: (-(scores[pair] or 0.0), pair),
        )

    def evaluate(pairs: Iterable[Pair]) -> int:
        new_pairs = sorted(set(pairs) - set(scores))
        scores.update(dict.fromkeys(new_pairs))
        rows = (
            score_candidates(closes, [AverageCross(*p) for p in new_pairs]).collect()
            if new_pairs
            else []
        )
        scores.update({new_pairs[row.candidate]: row.mean_return_pct for row in rows})
        return rows[0].market_count if rows else 0

    spacing = (10, 50)
    coarse_grid = product(
        _grid_points(short_bounds, spacing[0]), _grid_points(long_bounds, spacing[1])
    )
    market_count = evaluate([default_pair, *coarse_grid])
    for _ in range(refinements):
        spacing = (max(1, spacing[0] // 2), max(1, spacing[1] // 2))
        offsets = list(product(*[(-step, 0, step) for step in spacing]))
        neighbours = [
            (short + a, long + b)
            for short, long in rank_pairs()[:2]
            for a, b in offsets
        ]
        evaluate(filter(is_in_bounds, neighbours))

    best_pair = rank_pairs()[0]
    return bars.sparkSession.range(0, 1, 1, 1).select(
        F.lit(best_pair[0]).alias("short_window"),
        F.lit(best_pair[1]).alias("long_window"),
        F.lit(scores[best_pair]).cast("double").alias("mean_return_pct"),
        F.lit(scores[default_pair]).cast("double").alias("default_return_pct"),
        F.lit(market_count).cast("bigint").alias("market_count"),
        F.lit(len(scores)).cast("bigint").alias("candidates"),
    )


def _grid_points(bounds: Pair, spacing: int) -> list[int]:
    low, high = bounds
    return sorted({low, high, *(n for n in range(low, high) if n % spacing == 0)})
