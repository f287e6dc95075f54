"""The sequential part of the paper trading ledger: determine fills for orders sorted by account.

Accounts with many orders are settled speculatively. Given predicted fills, the balances are running sums.
Checking every order against them verifies the prediction up to the first mismatch and refines the rest.
When rejections are too frequent for speculation to pay off, orders are processed one at a time. Both paths
add the same numbers in the same order, so their results are bitwise identical.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

STATUSES = ["filled", "no_cash", "no_position", "invalid"]
_FILLED, _NO_CASH, _NO_POSITION, _INVALID = range(4)
# Orders per speculative chunk, and the minimum that must be verified for speculation to pay off.
_GUESSED, _WORTHWHILE = 2048, 512

Outcome = tuple[np.ndarray | list, np.ndarray | list, np.ndarray | list]


class Account:
    """Cash and per-market holdings. Orders are arrays of market, signed units (NaN if invalid) and cost."""

    def __init__(self, cash: float):
        self.cash, self.holdings = cash, {}

    def settle(
        self, markets: np.ndarray, units: np.ndarray, costs: np.ndarray
    ) -> Iterator[Outcome]:
        """Settle orders in chunks, yielding the statuses and the cash and holding after each order."""
        offset, backoff = 0, _GUESSED
        while len(units) - offset >= _WORTHWHILE:
            chunk = slice(offset, offset + _GUESSED)
            yield (verified := self._prove(markets[chunk], units[chunk], costs[chunk]))
            offset += len(verified[0])
            if len(verified[0]) >= _WORTHWHILE:
                backoff = _GUESSED
            else:
                backoff *= 4
                chunk = slice(offset, offset := offset + backoff)
                yield self._step(markets[chunk], units[chunk], costs[chunk])
        yield self._step(markets[offset:], units[offset:], costs[offset:])

    def _prove(
        self, markets: np.ndarray, units: np.ndarray, costs: np.ndarray
    ) -> Outcome:
        """Settle the prefix of orders that can be verified in a few rounds of speculation."""
        sort_idx = markets.argsort(kind="stable")
        by_market = np.split(sort_idx, np.flatnonzero(np.diff(markets[sort_idx])) + 1)
        fill_mask = ~np.isnan(units)
        positions = np.empty(len(units))
        for _ in range(3):
            deltas = np.where(fill_mask, units, 0)
            cash = np.cumsum(np.append(self.cash, np.where(fill_mask, -costs, 0)))
            for indices in by_market:
                positions[indices] = np.cumsum(
                    np.append(self.holdings[markets[indices[0]]], deltas[indices[:-1]])
                )
            checks = [np.isnan(units), costs > cash[:-1], -units > positions]
            statuses = np.select(checks, [_INVALID, _NO_CASH, _NO_POSITION], _FILLED)
            mismatches = np.flatnonzero(fill_mask != (statuses == _FILLED))
            fill_mask = statuses == _FILLED
            if not len(mismatches):
                break
        verified_count = mismatches[0] if len(mismatches) else len(units)
        positions = (positions + deltas)[:verified_count]
        self.cash = float(cash[verified_count])
        self.holdings.update(zip(markets[:verified_count].tolist(), positions.tolist()))
        return statuses[:verified_count], cash[1 : verified_count + 1], positions

    def _step(
        self, markets: np.ndarray, units: np.ndarray, costs: np.ndarray
    ) -> Outcome:
        cash = self.cash
        holdings = self.holdings
        statuses = []
        cash_after = []
        position_after = []
        for market, delta, cost in zip(
            markets.tolist(), units.tolist(), costs.tolist()
        ):
            if cost <= cash and -delta <= holdings[market]:
                cash -= cost
                holdings[market] += delta
                statuses.append(_FILLED)
            else:
                statuses.append(
                    _NO_CASH if cost > cash else _NO_POSITION if delta < 0 else _INVALID
                )
            cash_after.append(cash)
            position_after.append(holdings[market])
        self.cash = cash
        return statuses, cash_after, position_after


def fill_in_order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add ``status``, ``cash_after`` and ``position_after`` to orders sorted by account and id.

    Each row must include its account's opening ``cash`` and its market's opening ``holding``.
    """
    current_id = account = None
    for batch in filter(len, batches):
        account_ids, markets, units, prices, cash, holding = (
            batch[name].to_numpy(zero_copy_only=False)
            for name in ("account_id", "market", "units", "price", "cash", "holding")
        )
        costs, outcomes = units * prices, []
        for start, stop in pairwise(
            [0, *np.flatnonzero(np.diff(account_ids)) + 1, len(account_ids)]
        ):
            rows = slice(start, stop)
            if account_ids[start] != current_id:
                current_id = account_ids[start]
                account = Account(float(cash[start]))
            account.holdings = (
                dict(zip(markets[rows].tolist(), holding[rows].tolist()))
                | account.holdings
            )
            outcomes += account.settle(markets[rows], units[rows], costs[rows])
        statuses, cash_after, position_after = map(np.concatenate, zip(*outcomes))
        yield (
            batch.append_column("status", pa.array(statuses.astype(np.int32)))
            .append_column("cash_after", pa.array(cash_after))
            .append_column("position_after", pa.array(position_after))
        )
