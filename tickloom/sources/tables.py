"""Schemas and readers for the input tables."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.sources.formats import PARQUET, FileFormat

_PRICE_FIELDS = (
    "open_price double, high_price double, low_price double, close_price double"
)

SCORES_TYPE = "struct<positive: double, negative: double, neutral: double>"

SCHEMAS = {
    "ticks": """
        tick_id bigint, venue string, symbol string, tick_ms bigint, price double, amount double""",
    "candles": f"""
        row_id bigint, venue string, symbol string, open_ms bigint, {_PRICE_FIELDS}, volume double,
        fetched_at timestamp""",
    "paper_orders": """
        order_id bigint, account_id bigint, venue string, symbol string, side string,
        amount double, price double, placed_at timestamp""",
    "bot_trades": """
        trade_id bigint, account_id bigint, venue string, symbol string, side string, price double,
        position_size double, stop_loss double, traded_at timestamp""",
    "stock_bars": f"""
        row_id bigint, symbol string, bar_date date, {_PRICE_FIELDS}, volume bigint,
        fetched_at timestamp""",
    "portfolios": """
        portfolio_id bigint, symbols array<string>, start_date date, end_date date,
        initial_capital double, risk_aversion double, risk_per_trade double,
        max_position_size bigint, max_position_ratio double, max_drawdown double, max_var double""",
    "trade_reports": """
        report_id bigint, portfolio_id bigint, symbol string, order_type string, quantity bigint,
        price double, reported_at timestamp""",
    "company_facts": """
        symbol string, trailing_pe double, price_to_book double, dividend_yield double,
        book_value double, debt_to_equity double, satellite_pixels array<double>,
        card_counts array<bigint>""",
    "option_quotes": """
        quote_id bigint, symbol string, expiry date, kind string, strike double,
        implied_vol double""",
    "news_articles": f"""
        article_id bigint, symbol string, published_at timestamp, title string, description string,
        scores {SCORES_TYPE}""",
    "order_log_lines": "line_id bigint, run_id bigint, raw_line string",
    "polarity_words": "word string, polarity double, is_stop boolean",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read raw rows from ``<data_dir>/<name>.parquet``, which may be a file or a directory."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession, input_dir: str, name: str, source: FileFormat = PARQUET
) -> DataFrame:
    """Stream raw rows of table ``name`` from the Parquet, CSV or JSON files that arrive in ``input_dir``."""
    return source.read_stream(spark, SCHEMAS[name], input_dir)
