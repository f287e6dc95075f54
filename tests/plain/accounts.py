"""Row-by-row reference implementations of the paper account and bot trade jobs."""

from collections import Counter, defaultdict

from tests.plain.data import DAY, HOUR, finite, group_by, mean, once, sort_by, positive


def _deduplicate_orders(tables):
    return sort_by(once(tables.raw("paper_orders"), "order_id"), "order_id")


def _get_rejection_reason(order):
    if (order.side or "").lower() not in ("buy", "sell"):
        return "bad_side"
    if not positive(order.amount):
        return "bad_amount"
    return None if positive(order.price) else "bad_price"


def paper_order_ledger(tables):
    cash = defaultdict(lambda: 10_000.0)
    positions = defaultdict(float)
    for order in _deduplicate_orders(tables):
        position_key = (order.account_id, order.venue, order.symbol)
        status = "filled"
        if _get_rejection_reason(order):
            status = "invalid"
        elif order.side.lower() == "buy":
            if order.amount * order.price > cash[order.account_id]:
                status = "no_cash"
            else:
                cash[order.account_id] -= order.amount * order.price
                positions[position_key] += order.amount
        elif order.amount > positions[position_key]:
            status = "no_position"
        else:
            cash[order.account_id] += order.amount * order.price
            positions[position_key] -= order.amount
        yield order.order_id, *position_key, status, cash[order.account_id], positions[
            position_key
        ]


def stream_paper_ledger(tables):
    cash, positions, order_counts = {}, {}, Counter()
    for _, account, venue, symbol, status, cash_after, position in paper_order_ledger(
        tables
    ):
        cash[account], positions[account, venue, symbol] = cash_after, position
        order_counts[account, venue, symbol, status == "filled"] += 1
    return [
        (
            *key,
            positions[key],
            cash[key[0]],
            order_counts[*key, True],
            order_counts[*key, False],
        )
        for key in positions
    ]


def stream_order_screening(tables):
    for order in _deduplicate_orders(tables):
        if flag_reason := _get_rejection_reason(order) or (
            order.amount > 1000 and "large"
        ):
            yield order.order_id, order.account_id, order.venue, order.symbol, order.side, order.amount, flag_reason


def _worth(tables, units, *market):
    return units * tables.ticks[market][-1].price if market in tables.ticks else 0.0


def paper_account_roi(tables):
    cash, market_value = {}, defaultdict(float)
    for account, venue, symbol, position, balance, *_ in stream_paper_ledger(tables):
        cash[account] = balance
        market_value[account] += _worth(tables, position, venue, symbol)
    for account in cash:
        equity = cash[account] + market_value[account]
        yield account, cash[account], market_value[account], equity, (
            equity - 10_000
        ) / 100, equity >= 11_000


def account_milestones(tables):
    filled_order_ids = {
        row[0] for row in paper_order_ledger(tables) if row[4] == "filled"
    }
    hours = sorted({tick.hour for ticks in tables.ticks.values() for tick in ticks})
    prices = {
        (*market, hour): next(
            (tick.price for tick in reversed(ticks) if tick.hour <= hour), 0.0
        )
        for market, ticks in tables.ticks.items()
        for hour in hours
    }
    for account, orders in group_by(_deduplicate_orders(tables), "account_id").items():
        baseline, milestone_count, first_order_at = (
            10_000.0,
            0,
            min(order.placed_at for order in orders),
        )
        for hour in (hour for hour in hours if first_order_at < hour + HOUR):
            equity = 10_000.0
            for order in (
                order
                for order in orders
                if order.order_id in filled_order_ids and order.placed_at < hour + HOUR
            ):
                units = order.amount if order.side.lower() == "buy" else -order.amount
                equity += units * (
                    prices.get((order.venue, order.symbol, hour), 0.0) - order.price
                )
            milestone_count += (reached := (equity - baseline) / baseline >= 0.1)
            yield account, hour, equity, baseline, reached, milestone_count
            baseline = equity if reached else baseline


def _compute_performance(trades):
    return (
        len(trades),
        sum(trade.profit for trade in trades),
        mean([trade.profit > 0 for trade in trades] or [0]),
    )


def trade_performance(tables):
    trades_by_account = group_by(tables.bot_trades, "account_id")
    for account in {row.account_id for row in tables.raw("bot_trades")}:
        yield account, *_compute_performance(trades_by_account.get(account, []))


def trade_profit_history(tables):
    cumulative_profit = Counter()
    for trade in tables.bot_trades:
        cumulative_profit[trade.account_id] += trade.profit
        yield (
            trade.trade_id,
            trade.account_id,
            trade.venue,
            trade.symbol,
            trade.traded_at,
            trade.side,
            trade.price,
            trade.profit,
            cumulative_profit[trade.account_id],
        )


def stop_breaches(tables):
    for trade in tables.bot_trades:
        for tick in tables.ticks.get((trade.venue, trade.symbol), [])[-1:]:
            if (
                finite(trade.stop_loss)
                and (tick.price - trade.stop_loss) * trade.units <= 0
            ):
                position_key = trade.account_id, trade.venue, trade.symbol
                yield trade.trade_id, *position_key, trade.side, trade.stop_loss, tick.price, (
                    tick.price - trade.price
                ) * trade.units


def stream_performance_updates(tables):
    for account, trades in group_by(tables.bot_trades, "account_id").items():
        for hour in {trade.hour for trade in trades}:
            yield account, hour, *_compute_performance(
                [trade for trade in trades if trade.hour <= hour]
            )


def stream_daily_loss(tables):
    for key, trades in group_by(tables.bot_trades, "account_id", "day").items():
        loss, breached_at = 0.0, None
        for trade in trades:
            loss += min(trade.profit, 0)
            breached_at = breached_at or (trade.traded_at if loss < -500 else None)
        yield *key, len(trades), loss, loss < -500, breached_at


def model_weight_updates(tables):
    for account, trades in group_by(tables.bot_trades, "account_id").items():
        weights, day = [0.3, 0.2, 0.2, 0.3], trades[0].day
        while day <= trades[-1].day:
            win_rate = _compute_performance(
                [trade for trade in trades if trade.day <= day]
            )[2]
            factors = (0.9, 1.1, 1.1, 1.1) if win_rate < 0.5 else (1.1, 0.9, 0.9, 0.9)
            scaled_weights = [
                weight * factor for weight, factor in zip(weights, factors)
            ]
            weights = [weight / sum(scaled_weights) for weight in scaled_weights]
            yield account, day, win_rate, *weights
            day += DAY


def holdings(tables):
    trades_by_position = group_by(tables.bot_trades, "account_id", "venue", "symbol")
    return {
        key: sum(trade.units for trade in trades)
        for key, trades in trades_by_position.items()
    }


def venue_value_rollup(tables):
    metrics_by_scope = defaultdict(list)
    for (account, venue, symbol), units in holdings(tables).items():
        for scope in (
            ("market", venue, symbol),
            ("venue", venue, ""),
            ("account", "", ""),
        ):
            is_unpriced = (venue, symbol) not in tables.ticks
            metrics_by_scope[account, *scope].append(
                (_worth(tables, units, venue, symbol), 1, is_unpriced)
            )
    return [
        (*key, *map(sum, zip(*metrics))) for key, metrics in metrics_by_scope.items()
    ]


def trade_exit_scan(tables):
    for trade in tables.bot_trades:
        is_buy = trade.side == "buy"
        stop = (
            trade.stop_loss
            if finite(trade.stop_loss)
            else trade.price * (0.99 if is_buy else 1.01)
        )
        target = trade.price + 2 * (trade.price - stop)
        outcome = ("open", None, None)
        for tick in tables.ticks.get((trade.venue, trade.symbol), []):
            if tick.time > trade.traded_at:
                stop_hit = tick.price <= stop if is_buy else tick.price >= stop
                if stop_hit or (
                    tick.price >= target if is_buy else tick.price <= target
                ):
                    outcome = "stop" if stop_hit else "target", tick.time, tick.price
                    break
        yield trade.trade_id, stop, target, *outcome


def stream_circuit_breaker(tables):
    for key, trades in group_by(
        tables.bot_trades, "account_id", "venue", "symbol"
    ).items():
        halts = []
        for bar in tables.markets.get(key[1:], []):
            bar_end = bar.bar_time + HOUR
            if bar_end < trades[0].traded_at:
                continue
            last_trade_price = [
                trade.price for trade in trades if trade.traded_at <= bar_end
            ][-1]
            if (
                price_move := abs(bar.close_price - last_trade_price) / last_trade_price
            ) > 0.1:
                if not halts or bar_end > halts[-1][-1][0] + HOUR:
                    halts.append([])
                halts[-1].append((bar_end, price_move))
        for halt in halts:
            yield *key, halt[0][0], halt[-1][0] + HOUR, len(halt), max(
                price_move for _, price_move in halt
            )


daily_loss_history = stream_daily_loss
circuit_breaker_history = stream_circuit_breaker
