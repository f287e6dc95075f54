"""Readers for the raw and cleaned job input tables in a data directory."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.series import MARKET_SERIES, STOCK_SERIES, Series
from tickloom.functions.times import timestamp_literal, timeframe_ms
from tickloom.operators.accounts.bot_trades import filter_valid_trades
from tickloom.operators.holdings.positions import final_positions, stock_trades
from tickloom.operators.news import article_polarity, sentiment_per_symbol
from tickloom.operators.portfolios.panels import listed_symbols, portfolio_members
from tickloom.operators.prices.bars import (
    clean_candles,
    clean_stock_bars,
    resample_bars,
    last_stock_closes,
    with_returns,
)
from tickloom.operators.prices.factors import company_profile
from tickloom.operators.scaling.joins import semi_join
from tickloom.operators.scaling.tasks import repartition_by_keys
from tickloom.sources.bar_table import detect_table_type
from tickloom.sources.store import KeyedTable, Table
from tickloom.sources.tables import read_table


def get_bar_table(spark: SparkSession, base_dir: str, series: Series) -> KeyedTable:
    """Return the table of cleaned bars that ingestion jobs maintain under ``base_dir``."""
    return KeyedTable(
        spark, f"{base_dir}/bars", [*series.keys, series.time], version="row_id"
    )


@dataclass(frozen=True)
class InputTables:
    """Lazy views of the tables in ``data_dir``; nothing is read until a job requests rows.

    Each table is either ``<name>.parquet`` or a ``<name>`` directory imported by a ``plans.files`` job.
    Bars that have not been imported are read from the bucketed table if one exists, which avoids a shuffle.
    """

    spark: SparkSession
    data_dir: str

    def raw(self, name: str) -> DataFrame:
        """Read a raw input table by name."""
        imported_table = Table(self.spark, f"{self.data_dir}/{name}/records")
        return (
            imported_table.read()
            if imported_table.exists
            else read_table(self.spark, self.data_dir, name)
        )

    def _imported_bars(self, name: str, series: Series) -> KeyedTable:
        return get_bar_table(self.spark, f"{self.data_dir}/{name}", series)

    def _is_bucketed(self, series: Series) -> bool:
        name = "candles" if series == MARKET_SERIES else "stock_bars"
        table_type = detect_table_type(self.spark, self.data_dir, series)
        return table_type is not None and not self._imported_bars(name, series).exists

    def _bucketed(
        self, series: Series, start: datetime | None = None, end: datetime | None = None
    ) -> DataFrame:
        table = detect_table_type(self.spark, self.data_dir, series)(
            self.spark, self.data_dir, series
        )
        bars = table.read(start, end)
        return (
            bars
            if "row_id" in bars.columns
            else bars.withColumn("row_id", F.lit(0).cast("long"))
        )

    def _with_returns(self, bars: DataFrame, series: Series) -> DataFrame:
        return with_returns(
            (
                bars
                if self._is_bucketed(series)
                else repartition_by_keys(bars, *series.keys)
            ),
            series,
        )

    def market_bars(
        self,
        start: datetime | None = None,
        end: datetime | None = None,
        timeframe: str | None = None,
    ) -> DataFrame:
        """Return cleaned crypto bars, optionally filtered from ``start`` to ``end`` inclusive and resampled."""
        imported_table = self._imported_bars("candles", MARKET_SERIES)
        if imported_table.exists:
            time_col = F.col(MARKET_SERIES.time)
            in_range = time_col.between(
                timestamp_literal(start) if start else time_col,
                timestamp_literal(end) if end else time_col,
            )
            bars = imported_table.read(lambda df: df.filter(in_range))
        elif self._is_bucketed(MARKET_SERIES):
            bars = self._bucketed(MARKET_SERIES, start, end)
        else:
            bars = clean_candles(self.raw("candles"), start, end)
        return resample_bars(bars, timeframe_ms(timeframe)) if timeframe else bars

    def market_returns(self) -> DataFrame:
        """Return cleaned hourly crypto bars with bar numbers and returns."""
        return self._with_returns(self.market_bars(), MARKET_SERIES)

    def stock_bars(self) -> DataFrame:
        """Return cleaned daily stock bars."""
        if self._is_bucketed(STOCK_SERIES):
            return self._bucketed(STOCK_SERIES)
        imported_table = self._imported_bars("stock_bars", STOCK_SERIES)
        return (
            imported_table.read()
            if imported_table.exists
            else clean_stock_bars(self.raw("stock_bars"))
        )

    def stock_returns(self) -> DataFrame:
        """Return cleaned daily stock bars with bar numbers and returns."""
        return self._with_returns(self.stock_bars(), STOCK_SERIES)

    def listed_returns(self) -> DataFrame:
        """Return ``stock_returns`` for stocks that appear in at least one portfolio."""
        bars = semi_join(
            self.stock_bars(), listed_symbols(self.raw("portfolios")).select("symbol")
        )
        return self._with_returns(bars, STOCK_SERIES)

    def last_closes(self) -> DataFrame:
        """Return the date and closing price of each stock's latest bar."""
        is_clean = (
            self._is_bucketed(STOCK_SERIES)
            or self._imported_bars("stock_bars", STOCK_SERIES).exists
        )
        return last_stock_closes(
            self.stock_bars() if is_clean else self.raw("stock_bars")
        )

    def bot_trades(self) -> DataFrame:
        """Return the valid crypto bot trades."""
        return filter_valid_trades(self.raw("bot_trades"))

    def stock_trades(self) -> DataFrame:
        """Return the valid stock trades from the trade reports."""
        return stock_trades(self.raw("trade_reports"))

    def positions(self) -> DataFrame:
        """Return each portfolio's final position in each stock it traded."""
        return final_positions(self.stock_trades())

    def members(self) -> DataFrame:
        """Return each portfolio's constituent stocks with their packed return series."""
        return portfolio_members(self.raw("portfolios"), self.stock_returns())

    def company_profile(self) -> DataFrame:
        """Return fundamentals and alternative data for the stocks that have them."""
        return company_profile(self.raw("company_facts"))

    def article_polarity(self) -> DataFrame:
        """Return the polarity of each distinct article."""
        return article_polarity(self.raw("news_articles"), self.raw("polarity_words"))

    def sentiment(self) -> DataFrame:
        """Return the mean article polarity for each stock with news."""
        return sentiment_per_symbol(self.article_polarity())
