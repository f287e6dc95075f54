"""Readers for external feed files, each with an explicit schema.

Records that do not match the schema are kept, with their raw text in the ``unreadable`` column, so
jobs can quarantine them instead of dropping them.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.operators.prices.bars import PRICE_COLUMNS
from tickloom.sources.formats import CSV, JSON, FileFormat
from tickloom.sources.tables import SCHEMAS, SCORES_TYPE

NEWS_RESPONSE_SCHEMA = f"""symbol string, articles array<struct<
    article_id: bigint, published_at: timestamp, title: string, description: string,
    scores: {SCORES_TYPE}>>"""

# Each poll response contains rows of [epoch milliseconds, open, high, low, close, volume].
CANDLE_RESPONSE_SCHEMA = """
    poll_id bigint, venue string, symbol string, fetched_at timestamp, rows array<array<double>>"""

# Streamed rows must be non-null in whichever of these columns their table has; jobs need them to identify a row.
_REQUIRED_COLUMNS = {
    *("tick_id", "row_id", "order_id", "trade_id", "report_id", "article_id"),
    *("account_id", "portfolio_id", "venue", "symbol"),
    *("tick_ms", "open_ms", "bar_date", "placed_at", "traded_at", "reported_at"),
}


def _with_permissive_mode(source: FileFormat, **options: str) -> FileFormat:
    permissive_options = {
        "mode": "PERMISSIVE",
        "columnNameOfCorruptRecord": "unreadable",
    }
    return FileFormat(source.name, {**source.options, **options, **permissive_options})


def _read(
    spark: SparkSession, source: FileFormat, schema: str, path: str, **options: str
) -> DataFrame:
    return _with_permissive_mode(source, **options).read(
        spark, f"{schema}, unreadable string", path
    )


def _flag_missing_keys(df: DataFrame, *key_cols: str) -> DataFrame:
    """Flag rows with a null in any of ``key_cols`` as corrupt by populating ``unreadable``."""
    has_null_key = F.array_contains(F.array(*map(F.isnull, key_cols)), True)
    corrupt_record = F.when(has_null_key, F.to_json(F.struct("*")))
    return df.withColumn("unreadable", F.coalesce("unreadable", corrupt_record))


def stream_records(
    spark: SparkSession,
    input_dir: str,
    table: str,
    source: FileFormat,
    multiline: bool = False,
) -> DataFrame:
    """Stream CSV or JSON files from ``input_dir`` with the schema of ``table``, tolerating corrupt records.

    Streaming jobs quarantine corrupt records in their ``unreadable`` table. ``multiline`` allows records
    to span lines, but limits parallelism to one task per file.
    """
    permissive_format = _with_permissive_mode(source, multiLine=str(multiline).lower())
    df = permissive_format.read_stream(
        spark, f"{SCHEMAS[table]}, unreadable string", input_dir
    )
    return _flag_missing_keys(
        df, *(name for name in df.columns if name in _REQUIRED_COLUMNS)
    )


def read_stock_bar_files(
    spark: SparkSession, path: str, multiline: bool = False
) -> DataFrame:
    """Read CSV files with a header row using the ``stock_bars`` schema.

    ``multiline`` allows line breaks in quoted fields, but limits parallelism to one task per file.
    """
    bars = _read(
        spark, CSV, SCHEMAS["stock_bars"], path, multiLine=str(multiline).lower()
    )
    return _flag_missing_keys(bars, "row_id", "bar_date")


def read_news_responses(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON Lines with one symbol and its articles per line, flattened to ``news_articles`` rows."""
    responses = _read(spark, JSON, NEWS_RESPONSE_SCHEMA, path)
    non_empty_or_corrupt = responses.filter(
        F.col("unreadable").isNotNull() | (F.size("articles") > 0)
    )
    articles = non_empty_or_corrupt.select(
        "symbol", F.inline_outer("articles"), "unreadable"
    )
    return _flag_missing_keys(articles, "article_id", "symbol")


def read_candle_responses(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON Lines with one market poll response per line, flattened to ``candles`` rows."""
    responses = _read(spark, JSON, CANDLE_RESPONSE_SCHEMA, path)
    non_empty_or_corrupt = responses.filter(
        F.col("unreadable").isNotNull() | (F.size("rows") > 0)
    )
    candles = non_empty_or_corrupt.withColumn("row", F.explode_outer("rows")).select(
        F.col("poll_id").alias("row_id"),
        "venue",
        "symbol",
        F.get("row", 0).try_cast("bigint").alias("open_ms"),
        *[
            F.get("row", i).alias(name)
            for i, name in enumerate((*PRICE_COLUMNS, "volume"), start=1)
        ],
        "fetched_at",
        "unreadable",
    )
    return _flag_missing_keys(candles, "row_id", "venue", "symbol", "open_ms")


def read_run_configs(
    spark: SparkSession, path: str, one_per_file: bool = False
) -> DataFrame:
    """Read JSON run configurations, one per line or one per file, using the ``portfolios`` schema."""
    configs = _read(
        spark, JSON, SCHEMAS["portfolios"], path, multiLine=str(one_per_file).lower()
    )
    return _flag_missing_keys(
        configs, "portfolio_id", "symbols", "start_date", "end_date"
    )
