"""Portfolio allocation tests. Optimal weights can differ between solvers, so objective values are compared instead."""

import math
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import settings

from tests.compare import close
from tests.jobs import of
from tests.plain import portfolios as plain
from tests.plain.data import (
    pct_change,
    closes,
    deviation,
    group_by,
    growth_curve,
    mean,
    sort_by,
    sharpe,
)
from tickloom.operators.accounts.paper_session import cycle_targets
from tickloom.operators.portfolios.conditions import close_factors

DATASETS = ("awkward", "sample")


def extract_weights(rows, symbols):
    assert [row.symbol for row in sort_by(rows, "symbol")] == symbols
    weights = np.array([row.weight for row in sort_by(rows, "symbol")])
    assert weights.min() >= 0 and weights.sum() == pytest.approx(1)
    return weights


def assert_max_sharpe(reported_sharpe, weights, returns):
    assert close(reported_sharpe, sharpe(returns @ weights), 1e-7)
    assert close(
        reported_sharpe,
        plain.compute_max_sharpe(
            252 * returns.mean(axis=0), 252 * plain.covariance(returns)
        ),
        1e-7,
    )


def compute_performance(daily_returns, initial_returns=()):
    curve = growth_curve([*initial_returns, *daily_returns])
    return (
        curve[-1][0] - 1,
        sharpe(daily_returns, 0),
        min(drawdown for _, drawdown in curve),
    )


def build_account_panels(bars_by_market, account_markets):
    """Yield each (account, venue) key with its aligned returns panel, skipping keys that have none."""
    keys = [
        SimpleNamespace(basket=key[:2], symbol=key[2]) for key in set(account_markets)
    ]
    for basket, members in group_by(keys, "basket").items():
        bars_by_symbol = {
            m.symbol: bars_by_market.get((basket[1], m.symbol), []) for m in members
        }
        returns_by_symbol = {
            s: dict(zip([b.bar_time for b in bars[1:]], pct_change(closes(bars))[1:]))
            for s, bars in bars_by_symbol.items()
        }
        if panel := plain.align(returns_by_symbol):
            yield basket, panel


def build_traded_panels(tables, bars_by_market):
    return dict(
        build_account_panels(
            bars_by_market,
            [(t.account_id, t.venue, t.symbol) for t in tables.raw("bot_trades")],
        )
    )


def test_path_slice_can_be_generated_independently():
    full_path = close_factors(seed=5, path=9, first_bar=0, count=50_000)
    assert close_factors(5, 9, 1234, 100) == pytest.approx(
        full_path[1234:1334], abs=1e-15
    )
    assert (full_path.mean(), full_path.std()) == pytest.approx((1, 0.02), abs=3e-4)
    assert abs(np.corrcoef(full_path, close_factors(5, 10, 0, 50_000))[0, 1]) < 0.02


def simulate_stressed_return(rng, capital, first_closes, returns, signals):
    sampled_returns = returns.mean(axis=0) + 2 * returns.std(
        axis=0, ddof=1
    ) * rng.standard_t(3, returns.shape)
    prices = first_closes * np.cumprod(1 + np.maximum(sampled_returns, -0.99), axis=0)
    cash = capital
    shares = np.zeros(len(first_closes))
    for (day, asset), signal in np.ndenumerate(signals):
        if signal:
            share_delta = (
                math.floor(0.1 * cash / prices[day, asset])
                if signal > 0
                else -shares[asset]
            )
            cash -= share_delta * prices[day, asset]
            shares[asset] += share_delta
    return (cash + shares @ prices[-1]) / capital - 1
