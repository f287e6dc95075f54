"""Reference implementations of broker order log parsing and aggregation."""

import re
from collections import Counter, defaultdict
from datetime import datetime

from tests.plain.data import safe_divide


def _fields(line):
    fields, state = [""], "start"
    for char in line:
        if state == "quoted":
            state, fields[-1] = (
                ("closed", fields[-1]) if char == '"' else (state, fields[-1] + char)
            )
        elif char == ",":
            state = "start"
            fields.append("")
        elif char == '"' and state != "bare":
            state, fields[-1] = "quoted", fields[-1] + (
                '"' if state == "closed" else ""
            )
        elif char == '"' or state == "closed":
            return []
        else:
            state, fields[-1] = "bare", fields[-1] + char
    return [] if state == "quoted" else fields


def _parse_timestamp(text):
    if re.fullmatch(r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d[+-]\d\d:\d\d", text, re.ASCII):
        try:
            return datetime.strptime(text, "%Y-%m-%d %H:%M:%S%z")
        except ValueError:
            pass
    return None


def parse(line):
    """Parse a log line, returning [error] if it is invalid or [None, *event_fields] otherwise."""
    if len(fields := _fields(line)) != 14:
        return ["fields"]
    time, strategy, symbol, side, order_type, status, *_, price, quantity, cost = fields
    if not _parse_timestamp(time):
        return ["time"]
    if side.lower() not in ("buy", "sell"):
        return ["side"]
    if not all(
        re.fullmatch(r"(-?\d+(\.\d+)?)?", n, re.ASCII) for n in (price, quantity, cost)
    ):
        return ["number"]
    if status == "fill" and not (price and quantity):
        return ["fill"]
    text_fields = [
        text or None for text in (strategy, symbol, side.lower(), order_type, status)
    ]
    return [
        None,
        _parse_timestamp(time),
        *text_fields,
        *[float(n) if n else None for n in (price, quantity, cost)],
    ]


def order_log_ingest(tables):
    for row in tables.raw("order_log_lines"):
        if row.raw_line and not row.raw_line.startswith("time,"):
            yield row.line_id, row.run_id, *(parse(row.raw_line) + [None] * 9)[:10]


def order_lifecycle(tables):
    groups = defaultdict(list)
    for (
        _,
        run_id,
        error,
        time,
        _,
        _,
        side,
        order_type,
        status,
        price,
        quantity,
        cost,
    ) in order_log_ingest(tables):
        if not error:
            fill_amounts = (price * quantity, cost or 0) if status == "fill" else (0, 0)
            groups[run_id, side, order_type or ""].append((time, status, *fill_amounts))
    for key, events in groups.items():
        times, statuses, notionals, costs = zip(*events)
        new, filled, canceled = (
            Counter(statuses)[name] for name in ("new", "fill", "canceled")
        )
        counts = (
            len(events),
            new,
            filled,
            canceled,
            safe_divide(filled, filled + canceled),
        )
        yield *key, *counts, sum(notionals), sum(costs), min(times), max(times)
