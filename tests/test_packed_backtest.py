"""Tests that packed histories and stacked panels match the per-bar and per-panel results."""

import numpy as np
import pyarrow as pa
import pytest

from tests.compare import to_tuples
from tickloom.functions.series import Series
from tickloom.operators.portfolios import conditions

SERIES = Series(("name",), ("time",))


def generate_price_histories():
    rng = np.random.default_rng(3)
    walks = [
        100 * rng.normal(1, 0.03, length).cumprod()
        for length in (0, 1, 2, 14, 49, 50, 51, 300, 300, 300)
    ]
    return [
        *walks,
        np.full(80, 0.1),
        np.concatenate([walks[-1], np.full(70, 7.7), walks[-2].round()]),
    ]


def test_simulated_path_is_determined_by_seed_and_path_number():
    u1, u2 = np.random.Generator(np.random.PCG64([2**62, 9])).random((30, 2)).T
    expected = 1 + 0.02 * np.sqrt(-2 * np.log1p(-u1)) * np.cos(2 * np.pi * u2)
    np.testing.assert_allclose(
        conditions.close_factors(2**62, 9, 10, 20), expected[10:], rtol=1e-15
    )
    assert conditions.close_factors(2**62, 1, 10, 2).tolist() == [1.2, 1.2]
