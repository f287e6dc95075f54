"""Portfolio backtests in which all stocks trade their signals from a shared cash balance."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.numeric import is_positive
from tickloom.functions.series import STOCK_SERIES
from tickloom.operators.prices.bars import pack_series, trim
from tickloom.operators.scaling.joins import fan_out_join
from tickloom.operators.scaling.tasks import Columns, map_groups

_PACKED_COLUMNS = ("close_price", "signal")


def equity_curves(
    portfolios: DataFrame, signals: DataFrame, cash_fraction: float = 0.1
) -> DataFrame:
    """Return trade count, cash and equity per funded portfolio, for each in-range date on which a member has a bar.

    Members trade at the close, in list order. A positive ``signal`` spends ``cash_fraction`` of the cash on whole
    shares and a negative one closes the position. A member without a bar is valued at its last close.
    """

    def simulate_portfolio(members: pa.Table) -> Columns:
        members = members.sort_by("place")
        times, closes, bar_signals = (
            pc.list_flatten(members[name]).to_numpy()
            for name in ("times", *_PACKED_COLUMNS)
        )
        member_indices = pc.list_parent_indices(members["times"]).to_numpy()
        dates, day_indices = np.unique(times, return_inverse=True)
        signal_rows = np.flatnonzero(bar_signals)
        signal_rows = signal_rows[day_indices[signal_rows].argsort(kind="stable")]
        shares = [0.0] * members.num_rows
        changes = np.zeros(len(day_indices))
        balances = [members["initial_capital"][0].as_py()]
        for i, member, price, signal in zip(
            *(
                values.tolist()
                for values in (
                    signal_rows,
                    member_indices[signal_rows],
                    closes[signal_rows],
                    bar_signals[signal_rows],
                )
            )
        ):
            max_shares = balances[-1] * cash_fraction / price
            change = (
                -shares[member]
                if signal < 0
                else math.floor(max_shares) if max_shares < math.inf else 0
            )
            shares[member] += change
            changes[i] = change
            balances.append(balances[-1] - change * price)
        calendar = np.arange(len(dates))
        holdings_value = np.zeros(len(dates))
        for member_rows in np.split(
            np.arange(len(day_indices)), np.flatnonzero(np.diff(member_indices)) + 1
        ):
            holdings_value += np.append(
                0, changes[member_rows].cumsum() * closes[member_rows]
            )[np.searchsorted(day_indices[member_rows], calendar, "right")]
        cash = np.array(balances)[
            np.searchsorted(day_indices[signal_rows], calendar, "right")
        ]
        trade_counts = np.bincount(day_indices[changes != 0], minlength=len(dates))
        return {
            "bar_date": dates,
            "trade_count": trade_counts,
            "cash": cash,
            "holdings_value": holdings_value,
            "equity": cash + holdings_value,
        }

    exploded_symbols = F.posexplode(F.array_distinct(F.array_compact("symbols"))).alias(
        "place", "symbol"
    )
    portfolio_symbols = portfolios.filter(is_positive("initial_capital")).select(
        "portfolio_id", exploded_symbols, "start_date", "end_date", "initial_capital"
    )
    members = trim(
        fan_out_join(
            portfolio_symbols,
            pack_series(signals, STOCK_SERIES, *_PACKED_COLUMNS),
            ["symbol"],
        ),
        "start_date",
        "end_date",
        *_PACKED_COLUMNS
    )
    schema = "bar_date date, trade_count bigint, cash double, holdings_value double, equity double"
    return map_groups(
        members.filter(F.size("times") > 0),
        ["portfolio_id"],
        simulate_portfolio,
        schema,
    )
