"""Strict parsing, formatting and event summaries for broker CSV order logs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.numeric import null_to_false, null_to_zero
from tickloom.functions.orders import SIDES

# Order log header fields.
FIELDS = (
    "time",
    "strategy",
    "symbol",
    "side",
    "type",
    "status",
    "multiplier",
    "time_in_force",
    "asset.strike",
    "asset.multiplier",
    "asset.asset_type",
    "price",
    "filled_quantity",
    "trade_cost",
)
NUMERIC_FIELDS = ("price", "filled_quantity", "trade_cost")

_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",]*+'
_LINE_PATTERN = (
    rf"\A(?:(?:{_FIELD_PATTERN}),){{{len(FIELDS) - 1}}}(?:{_FIELD_PATTERN})\z"
)
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d[+-]([01]\d|2[0-3]):[0-5]\d\z"
)
_NUMBER_PATTERN = r"\A-?\d+(\.\d+)?\z"


def _parse_timestamp(text: Column) -> Column:
    def substring(start: int, length: int) -> Column:
        return F.substring(text, start, length)

    offset = F.make_dt_interval(
        hours=substring(21, 2).try_cast("int"), mins=substring(24, 2).try_cast("int")
    )
    local_time = F.concat(substring(1, 19), F.lit("Z")).try_cast("timestamp")
    utc_time = F.when(substring(20, 1) == "+", local_time - offset).otherwise(
        local_time + offset
    )
    return F.when(text.rlike(_TIMESTAMP_PATTERN), utc_time)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse lines into typed events, skipping headers and blanks and setting ``problem`` on invalid lines.

    The record structure is validated with a regex because Spark's CSV parser silently repairs
    malformed quoting and pads short lines.
    """
    line = F.col("raw_line")

    def unquote(text: Column) -> Column:
        unescaped = F.replace(
            text.substr(F.lit(2), F.length(text) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(text.startswith('"'), unescaped).otherwise(text)

    def get_field(name: str) -> Column:
        return F.nullif(F.get("fields", FIELDS.index(name)), F.lit(""))

    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),")
    )
    fields = F.when(~line.contains('"'), F.split(line, ","))
    split_lines = (
        lines.filter((line != "") & ~line.startswith(f"{FIELDS[0]},"))
        .withColumn(
            "fields",
            fields.when(line.rlike(_LINE_PATTERN), F.transform(raw_fields, unquote)),
        )
        .withColumns(
            {
                name: get_field(name)
                for name in ("time", "strategy", "symbol", "status", *NUMERIC_FIELDS)
            }
        )
        .withColumns(
            {"side": F.lower(get_field("side")), "order_type": get_field("type")}
        )
        .withColumn("event_time", _parse_timestamp(F.col("time")))
    )
    missing_fill_data = F.col("price").isNull() | F.col("filled_quantity").isNull()
    validation_error = (
        F.when(~null_to_false(F.array_size("fields") == len(FIELDS)), "fields")
        .when(F.col("event_time").isNull(), "time")
        .when(~null_to_false(F.col("side").isin(*SIDES)), "side")
        .when(
            ~F.least(*[F.col(name).rlike(_NUMBER_PATTERN) for name in NUMERIC_FIELDS]),
            "number",
        )
        .when((F.col("status") == "fill") & missing_fill_data, "fill")
    )
    values = {
        name: F.col(name)
        for name in ("event_time", "strategy", "symbol", "side", "order_type", "status")
    }
    values |= {name: F.col(name).try_cast("double") for name in NUMERIC_FIELDS}
    event_cols = [
        F.when(F.col("problem").isNull(), value).alias(name)
        for name, value in values.items()
    ]
    # The generator blocks predicate pushdown. Without it, a filter on ``problem`` would be rewritten in
    # terms of the raw line and would re-parse it for every field it references.
    parsed = F.inline(F.array(F.struct("problem", *event_cols)))
    return split_lines.withColumn("problem", validation_error).select(
        *lines.columns, parsed
    )


def format_events(events: DataFrame, strategy: str) -> DataFrame:
    """Format stock order events as order log fields, timestamped at the New York market open on the event date."""
    event_date = F.col("event_date")
    market_open = F.concat(event_date.cast("string"), F.lit(" 09:30:00")).cast(
        "timestamp_ntz"
    )
    market_open_utc = F.convert_timezone(
        F.lit("America/New_York"), F.lit("UTC"), market_open
    )
    values = {
        "time": F.concat(market_open_utc.cast("string"), F.lit("+00:00")),
        "strategy": F.lit(strategy),
        "type": F.col("order_type"),
        "multiplier": F.lit(1),
        "time_in_force": F.lit("gtc"),
        "asset.strike": F.lit(0.0),
        "asset.multiplier": F.lit(1),
        "asset.asset_type": F.lit("stock"),
        "price": _format_decimal("price"),
        "filled_quantity": _format_decimal("filled_quantity"),
        "trade_cost": F.when(F.col("status") == "fill", 0.0),
    }
    return events.select(
        *[values[name].alias(name) if name in values else name for name in FIELDS]
    )


def _format_decimal(col_name: str) -> Column:
    """Format a double in fixed-point notation, since the log does not allow scientific notation."""
    formatted = F.regexp_replace(
        F.format_string("%.20f", col_name), r"(\.\d+?)0*\z", "$1"
    )
    return F.when(F.col(col_name).isNotNull(), formatted)


def summarize_events(events: DataFrame) -> DataFrame:
    """Aggregate event counts, fill ratio, filled value and costs by run, side and order type."""
    status = F.col("status")
    is_fill = F.col("status") == "fill"
    return events.groupBy(
        "run_id", "side", F.coalesce("order_type", F.lit("")).alias("order_type")
    ).agg(
        F.count("*").alias("event_count"),
        *[
            F.count_if(status == name).alias(f"{name}_count")
            for name in ("new", "fill", "canceled")
        ],
        F.try_divide(
            F.count_if(is_fill), F.count_if(status.isin("fill", "canceled"))
        ).alias("fill_ratio"),
        null_to_zero(
            F.sum(F.when(is_fill, F.col("price") * F.col("filled_quantity")))
        ).alias("filled_value"),
        null_to_zero(F.sum(F.when(is_fill, F.col("trade_cost")))).alias("total_cost"),
        F.min("event_time").alias("first_time"),
        F.max("event_time").alias("last_time"),
    )
