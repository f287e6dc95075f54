"""The efficient frontier over all portfolio allocations in 25% increments.

A portfolio of m members has about m^4 / 24 candidates. They are scored from its covariance matrix
rather than from its returns, in one task per first member. Each task emits only its non-dominated
candidates, and these local frontiers are then merged into the final frontier.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.numeric import TOLERANCE
from tickloom.functions.ratios import PERIODS_PER_YEAR, RISK_FREE_RATE
from tickloom.operators.portfolios.allocation import per_portfolio
from tickloom.operators.portfolios.panels import Panel, covariance
from tickloom.operators.scaling.tasks import Columns, map_groups, as_matrix

_CANDIDATE_SCHEMA = "allocation string, annual_return double, annual_volatility double"


def is_non_dominated(
    returns: np.ndarray, risks: np.ndarray, slack: float
) -> np.ndarray:
    """Return a mask of the candidates that are Pareto-optimal in return and risk.

    A candidate is dominated if another is better beyond ``TOLERANCE`` in one measure and no worse
    in the other. ``slack`` is the relative tolerance for "no worse". With zero slack, dominance is
    transitive, so pruning a subset does not affect the final result.
    """
    order = np.argsort(-returns)
    sorted_neg_returns = -returns[order]
    running_min_risk = np.append(np.inf, np.minimum.accumulate(risks[order]))
    abs_returns = np.abs(returns)
    num_no_worse_returns = np.searchsorted(
        sorted_neg_returns, -returns + slack * abs_returns, side="right"
    )
    num_higher_returns = np.searchsorted(
        sorted_neg_returns, -returns - TOLERANCE * abs_returns, side="left"
    )
    dominated_on_risk = running_min_risk[num_no_worse_returns] < risks * (1 - TOLERANCE)
    return ~(
        dominated_on_risk
        | (running_min_risk[num_higher_returns] <= risks * (1 + slack))
    )


def _moments(panel: Panel) -> Columns:
    returns = panel.returns
    return {
        "symbols": [panel.symbols],
        "expected": [PERIODS_PER_YEAR * returns.mean(axis=0)],
        "cov": [PERIODS_PER_YEAR * covariance(returns).ravel()],
    }


def _local_frontier(task: pa.Table) -> Columns:
    symbols = as_matrix(task, "symbols")[0]
    expected_returns = as_matrix(task, "expected")[0]
    num_members = len(symbols)
    first = task["first"][0].as_py()
    cov = as_matrix(task, "cov").reshape(num_members, num_members)
    candidates = np.empty((0, 4), int)
    for second in range(first, num_members):
        third, fourth = np.triu_indices(num_members - second)
        new_candidates = np.broadcast_arrays(
            first, second, second + third, second + fourth
        )
        candidates = np.vstack([candidates, np.column_stack(new_candidates)])
        returns = expected_returns[candidates].mean(axis=1)
        risks = np.sqrt(
            cov[candidates[:, :, None], candidates[:, None, :]]
            .mean(axis=(1, 2))
            .clip(0.0)
        )
        on_frontier = is_non_dominated(returns, risks, slack=0.0)
        candidates, returns, risks = (
            candidates[on_frontier],
            returns[on_frontier],
            risks[on_frontier],
        )
    allocations = [
        ",".join(candidate_symbols) for candidate_symbols in symbols[candidates]
    ]
    return {
        "allocation": allocations,
        "annual_return": returns,
        "annual_volatility": risks,
    }


def _merge_frontiers(contenders: pa.Table) -> Columns:
    returns = contenders["annual_return"]
    risks = contenders["annual_volatility"]
    frontier = contenders.filter(
        is_non_dominated(returns.to_numpy(), risks.to_numpy(), slack=TOLERANCE)
    )
    return dict(zip(frontier.column_names, frontier.columns))


def efficient_frontier(members: DataFrame) -> DataFrame:
    """Return each portfolio's allocations that are non-dominated in return and volatility."""
    schema = "symbols array<string>, expected array<double>, cov array<double>"
    first_index = F.explode(F.sequence(F.lit(0), F.size("symbols") - 1))
    tasks = per_portfolio(members, _moments, schema).withColumn("first", first_index)
    local_frontiers = map_groups(
        tasks, ["portfolio_id", "first"], _local_frontier, _CANDIDATE_SCHEMA
    )
    frontier = map_groups(
        local_frontiers, ["portfolio_id"], _merge_frontiers, _CANDIDATE_SCHEMA
    )
    excess_return = F.col("annual_return") - RISK_FREE_RATE
    return frontier.withColumn(
        "sharpe", F.try_divide(excess_return, "annual_volatility")
    )
