"""Reference implementations of portfolio statistics and brute-force optimization."""

import math
from itertools import combinations, combinations_with_replacement

import numpy as np

from tests.plain.data import deviation, safe_divide, is_greater


def align(histories):
    """Return (symbols, common timestamps, return matrix), or None unless observations outnumber assets."""
    symbols = sorted(symbol for symbol, returns in histories.items() if returns)
    times = (
        sorted(set.intersection(*[set(histories[s]) for s in symbols]))
        if symbols
        else []
    )
    if len(times) <= len(symbols):
        return None
    return symbols, times, np.array([[histories[s][t] for s in symbols] for t in times])


def build_return_panels(tables):
    for p in tables.raw("portfolios"):
        histories = {
            s: {
                d: r
                for d, r in tables.stock_returns.get(s, {}).items()
                if p.start_date <= d <= p.end_date
            }
            for s in p.symbols
        }
        if panel := align(histories):
            yield p, *panel


def covariance(returns):
    return np.atleast_2d(np.cov(returns, rowvar=False))


def _subsets(size):
    return (
        list(subset)
        for n in range(1, size + 1)
        for subset in combinations(range(size), n)
    )


def compute_max_sharpe(expected_returns, cov):
    """Return the maximum long-only Sharpe ratio.

    The optimum is the unconstrained solution for some subset of the assets, so search every subset.
    """
    best = None
    for subset in _subsets(len(expected_returns)):
        sub_cov = cov[np.ix_(subset, subset)]
        excess = expected_returns[subset] - 0.02
        weights = np.linalg.pinv(sub_cov) @ excess if len(subset) > 1 else np.ones(1)
        if (weights >= 0).all() and weights @ sub_cov @ weights > 0:
            sharpe = weights @ excess / math.sqrt(weights @ sub_cov @ weights)
            best = sharpe if best is None else max(best, sharpe)
    return best


def maximize_utility(mean, cov, risk_aversion):
    best = (mean - risk_aversion * np.diag(cov)).max()
    for subset in _subsets(len(mean)):
        sub_cov = cov[np.ix_(subset, subset)]
        ones = np.ones((len(subset), 1))
        kkt_matrix = np.block(
            [[2 * risk_aversion * sub_cov, ones], [ones.T, np.zeros((1, 1))]]
        )
        weights = (np.linalg.pinv(kkt_matrix) @ np.append(mean[subset], 1))[:-1]
        if (weights >= 0).all():
            weights /= weights.sum()
            best = max(
                best,
                weights @ mean[subset] - risk_aversion * weights @ sub_cov @ weights,
            )
    return best


def shrink_covariance(returns):
    x = returns - returns.mean(axis=0)
    assets = range(returns.shape[1])
    sample_cov = np.array(
        [[np.mean(x[:, i] * x[:, j]) for j in assets] for i in assets]
    )
    fourth_moments = np.array(
        [[np.mean(x[:, i] ** 2 * x[:, j] ** 2) for j in assets] for i in assets]
    )
    target = np.trace(sample_cov) / len(sample_cov) * np.eye(len(sample_cov))
    distance = ((sample_cov - target) ** 2).sum()
    sampling_variance = ((fourth_moments - sample_cov**2) / len(x)).sum()
    intensity = safe_divide(min(sampling_variance, distance), distance) or 0.0
    return intensity, 252 * ((1 - intensity) * sample_cov + intensity * target)


def portfolio_return_table(tables):
    for p in tables.raw("portfolios"):
        histories = {
            s: tables.stock_returns[s]
            for s in sorted(tables.stock_returns.keys() & p.symbols)
        }
        for day in set().union(*histories.values()):
            if p.start_date <= day <= p.end_date:
                symbols = [symbol for symbol in histories if day in histories[symbol]]
                yield p.portfolio_id, day, symbols, [
                    histories[symbol][day] for symbol in symbols
                ]


def portfolio_covariance(tables):
    for p, symbols, dates, returns in build_return_panels(tables):
        cov = covariance(returns)
        means = 252 * returns.mean(axis=0)
        for a, b in combinations_with_replacement(range(len(symbols)), 2):
            pearson = safe_divide(cov[a, b], math.sqrt(cov[a, a] * cov[b, b]))
            yield p.portfolio_id, symbols[a], symbols[b], len(dates), *means[
                [a, b]
            ], 252 * cov[a, b], pearson


def shrunk_covariance(tables):
    for p, symbols, _, returns in build_return_panels(tables):
        intensity, cov = shrink_covariance(returns)
        for a, b in combinations_with_replacement(range(len(symbols)), 2):
            yield p.portfolio_id, symbols[a], symbols[b], intensity, cov[a, b]


def _dominates(point, other):
    no_worse = not is_greater(other[0], point[0]) and not is_greater(point[1], other[1])
    return no_worse and (
        is_greater(point[0], other[0]) or is_greater(other[1], point[1])
    )


def portfolio_frontier(tables):
    for p, symbols, _, returns in build_return_panels(tables):
        points = {}
        for asset_indices in combinations_with_replacement(range(len(symbols)), 4):
            daily_returns = returns[:, asset_indices].mean(axis=1)
            points[",".join(symbols[i] for i in asset_indices)] = (
                252 * daily_returns.mean(),
                math.sqrt(252) * deviation(daily_returns),
            )
        for name, point in points.items():
            if not any(_dominates(other, point) for other in points.values()):
                yield p.portfolio_id, name, *point, safe_divide(
                    point[0] - 0.02, point[1]
                )


def resolved_symbols(tables):
    for p in tables.raw("portfolios"):
        for symbol in (symbols := set(p.symbols) - {None}):
            dates = [
                b.bar_date
                for b in tables.stocks.get(symbol, [])
                if p.start_date <= b.bar_date <= p.end_date
            ]
            status = (
                "bad_range"
                if p.start_date > p.end_date
                else "ok" if dates else "no_data"
            )
            date_range = min(dates, default=None), max(dates, default=None)
            yield p.portfolio_id, symbol, 1 / len(symbols), len(
                dates
            ), *date_range, status, p.max_var
