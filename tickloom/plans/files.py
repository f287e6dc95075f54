"""Jobs that import user-supplied files into a data directory that all other jobs can read."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.plans import ingest
from tickloom.plans.portfolios import regime_portfolio_backtest
from tickloom.sources import feeds


def import_stock_bars(
    spark: SparkSession, csv_dir: str, data_dir: str, *, multiline: bool = False
) -> DataFrame:
    """Merge daily stock bars from CSV files into ``data_dir``.

    Large files are read in parallel unless ``multiline`` is set to allow line breaks in quoted fields. Invalid
    and malformed rows are quarantined with a reason. Importing a file is idempotent.
    """
    return ingest.ingest_stock_bars(
        feeds.read_stock_bar_files(spark, csv_dir, multiline), f"{data_dir}/stock_bars"
    )


def import_candles(spark: SparkSession, json_dir: str, data_dir: str) -> DataFrame:
    """Upsert candles from JSON exchange responses into ``data_dir``, keeping the latest poll of each bar."""
    return ingest.merge_polls(
        feeds.read_candle_responses(spark, json_dir), f"{data_dir}/candles"
    )


def import_news(spark: SparkSession, json_dir: str, data_dir: str) -> DataFrame:
    """Merge JSON news API responses into ``data_dir``, deduplicating articles per symbol."""
    return ingest.ingest_news(
        feeds.read_news_responses(spark, json_dir), f"{data_dir}/news_articles"
    )


def import_portfolios(
    spark: SparkSession, json_dir: str, data_dir: str, *, one_per_file: bool = False
) -> DataFrame:
    """Load JSON run configurations, one per line or per file, as the portfolios table in ``data_dir``."""
    return ingest.store_run_configs(
        feeds.read_run_configs(spark, json_dir, one_per_file), f"{data_dir}/portfolios"
    )


def backtest_files(
    spark: SparkSession,
    csv_dir: str,
    json_dir: str,
    data_dir: str,
    *,
    multiline: bool = False,
    one_per_file: bool = False,
) -> DataFrame:
    """Compute each portfolio's daily equity under the regime strategy from CSV prices and JSON configurations.

    Imports both into ``data_dir``, runs ``regime_portfolio_backtest`` on the data stored there and writes
    the output to the ``backtest`` subdirectory.
    """
    import_stock_bars(spark, csv_dir, data_dir, multiline=multiline)
    import_portfolios(spark, json_dir, data_dir, one_per_file=one_per_file)
    return regime_portfolio_backtest(spark, data_dir, output_dir=f"{data_dir}/backtest")
