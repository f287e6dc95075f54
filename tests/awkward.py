"""Small synthetic versions of all input tables, covering edge cases.

The data includes nulls, NaN and infinities, duplicates, corrections and late-arriving rows, constant, short and
identical series, names that need CSV quoting, and heavy skew towards one market, account and portfolio.
"""

import math
import os
from datetime import date, datetime, time, timedelta, timezone
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.plain.data import DAY, EPOCH, HOUR
from tickloom.sources.tables import SCHEMAS

INVALID_VALUES = (None, math.nan, math.inf, -math.inf, 0.0, -1.0)
SPECIAL_CHARS_SYMBOL = ' a,"b"\\\r\né '
WEEK_START = datetime(2022, 12, 28, tzinfo=timezone.utc)
MARKETS = [
    ("north", "AAA/USD"),
    ("north", "BBB/USD"),
    ("north", "FLAT/USD"),
    ("south", SPECIAL_CHARS_SYMBOL),
    ("", ""),
]
TRADING_DAYS = [
    day for n in range(790) if (day := date(2021, 11, 1) + n * DAY).weekday() < 5
]
STOCKS = [
    "AAA",
    "BBB",
    "TWIN",
    "DOWN",
    "FLAT",
    "JUMPY",
    "SHORT",
    "ONE",
    SPECIAL_CHARS_SYMBOL,
    "",
]
TOPIC_VOCABULARIES = [
    [f"{stem}{n}" for n in range(12)] for stem in ("öl", "bank", "ship", "код", "farm")
]


def _pick(random, options):
    return options[random.integers(len(options))]


def _maybe_corrupt(random, value, probability=0.04):
    return _pick(random, INVALID_VALUES) if random.random() < probability else value


def _random_walk(random, count, drift=0.0, step=0.015):
    return 50 * np.exp(np.cumsum(random.normal(drift, step, count)))


def _to_epoch_ms(timestamp):
    return round(timestamp.timestamp() * 1000)


def _simulate_bar_deliveries(random, key, event_time, close, volume):
    """Yield the raw records for one bar, which may arrive late, be corrected or have a corrupt duplicate."""
    open_price = round(close * random.uniform(0.99, 1.01), 3) if volume else close
    wick_sizes = close * 0.01 * random.random(2) * bool(volume)
    prices = [
        open_price,
        max(open_price, close) + wick_sizes[0],
        min(open_price, close) - wick_sizes[1],
        close,
    ]
    scenario_draw = random.random()
    arrival_time = event_time + (
        _pick(random, [3, 40, 600]) * DAY if scenario_draw < 0.02 else HOUR
    )
    if 0.02 < scenario_draw < 0.06:
        yield *key, *[price * 1.2 for price in prices], volume, arrival_time
        arrival_time += _pick(random, [1, 300, 9000]) * HOUR
    yield *key, *prices, volume, arrival_time
    if scenario_draw > 0.95:
        prices[random.integers(4)] = _pick(random, INVALID_VALUES)
        yield *key, *prices, _pick(random, [volume, None, -1]), arrival_time + HOUR


def _assign_row_ids(rows):
    return [
        (row_id, *row)
        for row_id, row in enumerate(sorted(rows, key=lambda row: row[-1]))
    ]


def candles(random):
    series = [
        (MARKETS[0], WEEK_START - 300 * HOUR, _random_walk(random, 460)),
        (MARKETS[1], WEEK_START - 220 * HOUR, _random_walk(random, 380, 0.002, 0.04)),
        (MARKETS[2], WEEK_START, np.full(130, 0.1)),
        (
            MARKETS[3],
            WEEK_START + timedelta(milliseconds=1_234_567),
            _random_walk(random, 70),
        ),
        (MARKETS[4], WEEK_START, _random_walk(random, 3)),
        (
            ("south", "AAA/USD"),
            datetime(2021, 12, 30, tzinfo=timezone.utc),
            _random_walk(random, 130),
        ),
        (("south", "OLD"), EPOCH - 3 * HOUR, _random_walk(random, 6)),
        (("south", "LONE"), WEEK_START, _random_walk(random, 1)),
    ]
    rows = []
    for market, start, closes in series:
        for n, close in enumerate(closes.round(3)):
            if n < 3 or random.random() > 0.03:
                volume = (
                    0.0 if market == MARKETS[2] else round(random.uniform(1, 900), 1)
                )
                rows += _simulate_bar_deliveries(
                    random,
                    (*market, _to_epoch_ms(start + n * HOUR)),
                    start + n * HOUR,
                    close,
                    volume,
                )
    return _assign_row_ids(rows + [rows[200]] * 300)


def ticks(random):
    rows = [(0, "south", "OLD", ms, 2.0, 1.0) for ms in (-3_600_001, -3_600_000, -1, 0)]
    for market, count in [
        *zip(MARKETS, (2600, 300, 40, 30, 1)),
        (("south", "BARE"), 2),
    ]:
        times = np.sort(random.integers(0, 160 * 3_600_000, count)) + _to_epoch_ms(
            WEEK_START
        )
        times[count // 3 : count // 2] = times[count // 3]
        prices = (
            np.full(count, 0.1)
            if market == MARKETS[2]
            else _random_walk(random, count, step=0.003).round(2)
        )
        for ms, price in zip(times, prices):
            price_or_outlier = price * 1000 if random.random() < 0.001 else price
            rows.append(
                (
                    len(rows),
                    *market,
                    ms,
                    _maybe_corrupt(random, price_or_outlier),
                    _maybe_corrupt(random, 2.5),
                )
            )
    rows = [
        (tick_id, *row[1:])
        for tick_id, row in zip(random.permutation(len(rows)) - 5, rows)
    ]
    return rows + rows[::17] + [rows[500]] * 400


def paper_orders(random):
    sides = ["buy"] * 6 + ["sell"] * 5 + ["BUY", "Sell", " buy", "", None, "hold"]
    rows = [
        (0, 7, *MARKETS[0], "buy", 1000.0, 10.0, WEEK_START),
        (1, 8, *MARKETS[0], None, None, None, WEEK_START),
    ]
    for n in range(2, 400):
        amount = _pick(random, [5.0, 10.0, 10.0, 90.5, 1500.0])
        price = round(random.uniform(40, 60), 2)
        market = _pick(random, [*MARKETS, MARKETS[0], ("north", "aaa/usd")])
        order = (
            _pick(random, sides),
            _maybe_corrupt(random, amount),
            _maybe_corrupt(random, price),
        )
        rows.append(
            (
                n * 7,
                _pick(random, [1, 1, 1, 2, 3]),
                *market,
                *order,
                WEEK_START + random.uniform(0, 100) * HOUR,
            )
        )
    return rows + rows[::9]


def bot_trades(random):
    account_markets = [(1, 0)] * 12 + [
        (1, 1),
        (1, 2),
        (2, 0),
        (2, 1),
        (2, 3),
        (3, 2),
        (3, 4),
        (4, 1),
    ]
    rows = [
        (1000, 9, *MARKETS[0], "BUY", 50.0, 1.0, None, WEEK_START),
        (1001, 4, "west", "NEW", "buy", 1.0, 1.0, 0.5, WEEK_START),
    ]
    for trade_id in random.permutation(450):
        account, market_index = _pick(random, account_markets)
        price = 0.1 if market_index == 2 else round(random.uniform(42, 58), 2)
        hour_offsets = [
            random.uniform(0, 50),
            random.uniform(100, 170),
            random.integers(30).item(),
        ]
        event_time = WEEK_START + _pick(random, hour_offsets) * HOUR
        stop_price = _maybe_corrupt(
            random, price * _pick(random, [0.8, 0.98, 1.02, 1.2]), 0.2
        )
        fill = _maybe_corrupt(random, price), _maybe_corrupt(
            random, round(random.uniform(1, 40), 1)
        )
        rows.append(
            (
                trade_id,
                account,
                *MARKETS[market_index],
                _pick(random, ["buy", "sell"]),
                *fill,
                stop_price,
                event_time,
            )
        )
    return rows


def stock_bars(random):
    count = len(TRADING_DAYS)
    index_prices = _random_walk(random, count, step=0.01) * np.exp(
        0.4 * np.sin(np.arange(count) / 45)
    )
    outperformer_prices = index_prices * _random_walk(random, count, 0.001, 0.004) / 50
    volatile_prices = _random_walk(random, 340, 0.002, 0.06)
    volatile_prices[100:140] = volatile_prices[100]
    closes = [
        outperformer_prices,
        _random_walk(random, count, 0.001),
        outperformer_prices,
        _random_walk(random, 120, -0.01),
        np.full(70, 0.1),
    ]
    closes += [
        volatile_prices,
        _random_walk(random, 3),
        _random_walk(random, 1),
        _random_walk(random, 52),
        _random_walk(random, 95),
        index_prices,
    ]
    rows = [("BAD", TRADING_DAYS[0], None, None, None, None, None, WEEK_START)]
    for symbol, prices in zip([*STOCKS, "^BROAD"], closes):
        prices = prices.round(3)
        for n, (day, close) in enumerate(zip(TRADING_DAYS[-len(prices) :], prices)):
            if symbol not in ("BBB", "JUMPY", "^BROAD") or random.random() > 0.01:
                volume = (
                    0 if close == prices[n - 1] else int(random.lognormal(13.8, 0.7))
                )
                rows += _simulate_bar_deliveries(
                    random,
                    (symbol, day),
                    datetime.combine(day, time(21), timezone.utc),
                    close,
                    volume,
                )
    return _assign_row_ids(rows + [rows[300]] * 500)


def portfolios(random):
    full_period = (TRADING_DAYS[0], TRADING_DAYS[-1])
    default_params = (1e6, 0.5, 0.01, 2000, 0.3, -0.1, 0.02)
    return [
        (
            1,
            ["AAA", "BBB", "^BROAD", "AAA", None, "aaa", " AAA", "BAD"],
            *full_period,
            *default_params,
        ),
        (
            2,
            ["AAA", "TWIN", "BBB", "JUMPY"],
            *full_period,
            5e4,
            40.0,
            0.02,
            50,
            0.2,
            -0.5,
            None,
        ),
        (
            3,
            ["FLAT", "DOWN", "", SPECIAL_CHARS_SYMBOL],
            *full_period,
            0.0,
            0.0,
            0.01,
            100,
            0.5,
            -0.1,
            0.001,
        ),
        (4, ["FLAT"], *full_period, 1e3, 1.0, math.inf, 100, -1.0, 0.0, math.nan),
        (
            5,
            ["DOWN", "FLAT"],
            *full_period,
            math.nan,
            math.nan,
            math.nan,
            0,
            math.nan,
            math.nan,
            0.0,
        ),
        (
            6,
            ["AAA", "BBB"],
            *reversed(full_period),
            -1e4,
            -1.0,
            -0.01,
            -5,
            0.2,
            -0.1,
            math.inf,
        ),
        (7, ["SHORT", "AAA", "ONE"], *full_period, *default_params),
        (8, ["BBB", "AAA"], TRADING_DAYS[100], TRADING_DAYS[102], *default_params),
        (9, [], *full_period, *default_params),
        (10, [None], *full_period, *default_params),
    ]


def trade_reports(random):
    portfolio_symbols = (
        [(1, "AAA")] * 25
        + [(1, "JUMPY")] * 10
        + [(2, "JUMPY"), (2, "BBB"), (3, ""), (3, SPECIAL_CHARS_SYMBOL), (4, "FLAT")]
    )
    portfolio_symbols += [
        (5, "DOWN"),
        (6, "BBB"),
        (7, "ONE"),
        (7, "SHORT"),
        (8, "TWIN"),
        (8, "NONE"),
        (99, "AAA"),
    ]
    rows = []
    for report_id in random.permutation(400):
        day = TRADING_DAYS[0] + int(random.integers(-10, 800)) * DAY
        event_time = datetime.combine(
            day,
            _pick(random, [time(0), time(15), time(23, 59, 59, 999_999)]),
            timezone.utc,
        )
        order = (
            _pick(random, ["BUY"] * 6 + ["SELL"] * 3 + ["buy"]),
            _pick(random, [0, -3, 1, 75, 101, 300, 555]),
        )
        rows.append(
            (
                report_id,
                *_pick(random, portfolio_symbols),
                *order,
                _maybe_corrupt(random, 49.99, 0.2),
                event_time,
            )
        )
    return rows + [(row[0] + 1000, *row[1:]) for row in rows[::20]]


def company_facts(random):
    return [
        (
            "AAA",
            12.0,
            1.5,
            0.02,
            30.0,
            80.0,
            [0.2, None, math.nan, 0.6],
            [100, 110, None, 90, 0, 50, 75],
        ),
        ("BBB", 45.0, None, math.nan, -4.0, math.inf, [], [5]),
        ("TWIN", math.nan, 1.0, 0.0, math.inf, None, None, None),
        ("JUMPY", -math.inf, 1.0, 0.0, 0.0, 1.0, [math.inf], []),
        ("UNLISTED", 20.0, 1.0, 0.0, 1.0, 1.0, [1.0], [1, 2]),
    ]


def option_quotes(random):
    last_day = TRADING_DAYS[-1]
    rows = [
        ("FLAT", last_day, option_type, strike, 0.3)
        for option_type in ("call", "put")
        for strike in (0.05, 0.1 + 0.05)
    ]
    rows += [
        ("DOWN", last_day, "call", 20.0, 0.5),
        ("DOWN", last_day + DAY, "put", 20.0, 0.5),
        ("NONE", last_day, "put", 1.0, 1.0),
    ]
    rows += [
        ("TWIN", last_day, option_type, 50.0, 90.0) for option_type in ("call", "put")
    ]
    for _ in range(400):
        option = last_day + _pick(random, [-7, 7, 35]) * DAY, _pick(
            random, ["call", "put", "Call"]
        )
        strike = _maybe_corrupt(random, 20.0 * random.integers(1, 7)) or 0.0
        rows.append(
            (
                _pick(random, ["AAA", "BBB", "JUMPY"]),
                *option,
                strike,
                _maybe_corrupt(random, random.random()),
            )
        )
    return [(quote_id, *row) for quote_id, row in enumerate(rows)]


def polarity_words(random):
    scored_words = [
        (word, round(random.uniform(-1, 1), 2), False)
        for vocabulary in TOPIC_VOCABULARIES
        for word in vocabulary[:5]
    ]
    return scored_words + [
        ("the", None, True),
        ("of", None, True),
        ("x", 1.0, False),
        ("odd", math.nan, False),
    ]


def news_articles(random):
    rows = []
    for article_id in random.permutation(330):
        vocabulary = TOPIC_VOCABULARIES[article_id % len(TOPIC_VOCABULARIES)] + [
            "the",
            "of",
            "x",
            "odd",
        ]
        title = " ".join(random.choice(vocabulary, 4)).upper() + ": news"
        text = "<b>" + ", \n".join(random.choice(vocabulary, 25)) + '</b> "🙂"'
        day = _pick(random, TRADING_DAYS[-70:])
        event_time = datetime.combine(
            day, _pick(random, [time(0), time(0, 0, 0, 1), time(14)]), timezone.utc
        )
        sentiment_scores = [
            _maybe_corrupt(random, _pick(random, [0.0, 0.0, 1.5, 9.0, 900.0]), 0.02)
            for _ in range(3)
        ]
        fields = (
            event_time,
            title,
            text,
            dict(zip(("positive", "negative", "neutral"), sentiment_scores)),
        )
        symbol = _pick(random, ["AAA"] * 5 + ["JUMPY", "JUMPY", "DOWN", "UNLISTED"])
        rows.append(
            (
                article_id,
                symbol,
                *[None if random.random() < 0.1 else field for field in fields],
            )
        )
    rows += [
        (1000, "SILENT", None, None, None, None),
        (1001, SPECIAL_CHARS_SYMBOL, WEEK_START, "", "", None),
    ]
    return rows + rows[::11] + [(row[0], "BBB", *row[2:]) for row in rows[:6]]


def order_log_lines(random):
    # Synthetic log lines, deliberately corrupted for testing.
    valid_fields = "2021-06-14 09:30:00-04:00,plain,AAA,buy,market,fill,1,gtc,0.0,1,stock,10.5,3,0.25".split(
        ","
    )
    field_variants = {
        0: [
            "2021-02-29 09:30:00-05:00",
            "2021-01-04 24:00:00+00:00",
            "2021-01-04 09:30:00",
            "",
            "2021-1-4 09:30:00+01:00",
            "2021-01-04 09:30:60+00:00",
            "2020-02-29 23:59:59+05:45",
            '"2021-01-04 09:30:00-19:00"',
        ],
        1: [
            '"a, ""b"""',
            '"open',
            'in"side',
            '"shut"x',
            '""',
            "",
            " padded ",
            '"' + "long," * 3000 + '"',
        ],
        3: ["SELL", " buy", "", "short"],
        4: ["limit", ""],
        5: ["new", "canceled", "FILL", ""],
        11: ["", "-2", "1e3", "1.", ".5", "NaN", '"7.25"', "٣"],
        12: ["", "+3"],
        13: ["", "x", "0.25,extra", "0.25\r"],
    }
    lines = [
        "time,strategy,symbol",
        "",
        " ",
        ",".join(valid_fields),
        ",".join(valid_fields),
        ",".join(valid_fields[:9]),
    ]
    lines += [
        ",".join([*valid_fields[:i], value, *valid_fields[i + 1 :]])
        for i, values in field_variants.items()
        for value in values
    ]
    return [
        (line_number, line_number % 2, line) for line_number, line in enumerate(lines)
    ]


TABLE_BUILDERS = (
    candles,
    ticks,
    paper_orders,
    bot_trades,
    stock_bars,
    portfolios,
    trade_reports,
    company_facts,
    option_quotes,
    polarity_words,
    news_articles,
    order_log_lines,
)


def build_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate the rows of every table, keyed by table name."""
    return {
        builder.__name__: builder(np.random.default_rng(seed))
        for builder in TABLE_BUILDERS
    }


def write_tables(data_dir: Path, **tables: list[tuple]) -> str:
    """Write each table as Parquet with its declared schema. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in (builder.__name__ for builder in TABLE_BUILDERS):
        schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(pa.Table.from_pylist(rows, schema), data_dir / f"{name}.parquet")
    return str(data_dir)


def sample_dir() -> str:
    """Return the directory of the smallest sample dataset."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"
