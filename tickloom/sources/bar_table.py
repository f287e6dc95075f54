"""Catalog tables of cleaned bars, partitioned by month and bucketed and sorted by series.

The tables can be queried by name in SQL. Date range filters prune month partitions, and since each series is in
a single bucket, per-series windows and aggregations need no shuffle. ``BarTable`` stores immutable bars, while
``VersionedBarTable`` stores bars from feeds that send corrections.
"""

from datetime import date, datetime
from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.series import MARKET_SERIES, STOCK_SERIES, Series
from tickloom.functions.times import timestamp_literal, utc_day
from tickloom.operators.prices.bars import PRICE_COLUMNS
from tickloom.operators.scaling.joins import latest_per_key
from tickloom.session import get_shuffle_partitions
from tickloom.sources.store import list_paths

_PRICE_FIELDS = ", ".join(f"{name} double" for name in PRICE_COLUMNS)
# Subdirectory of the data directory and DDL schema for each series type.
_TABLE_SPECS = {
    MARKET_SERIES: (
        "market_bars",
        f"venue string, symbol string, bar_time timestamp, {_PRICE_FIELDS}, volume double",
    ),
    STOCK_SERIES: (
        "daily_bars",
        f"symbol string, bar_date date, {_PRICE_FIELDS}, volume bigint",
    ),
}
# Sentinel load number that sorts after all real ones.
LATEST_LOAD_NO = 2**63 - 1


class BarTable:
    """Bar table for ``series`` in ``data_dir``, registered in the session catalog if not already present.

    ``buckets`` determines the read parallelism and defaults to the number of shuffle partitions. It is fixed
    by the first write and is part of the table path. If ``name`` is omitted, it is derived from the table
    location.
    """

    # Table directory suffix, and the columns that distinguish versions of the same bar.
    _SUFFIX = ""
    _VERSION: tuple[str, ...] = ()

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        series: Series,
        name: str | None = None,
        buckets: int | None = None,
    ):
        base_name = _TABLE_SPECS[series][0] + self._SUFFIX
        columns_ddl = ", ".join(
            [_TABLE_SPECS[series][1], *(f"{column} bigint" for column in self._VERSION)]
        )
        existing_buckets = self.stored_buckets(spark, data_dir, series)
        self._spark = spark
        self._series = series
        self._buckets = existing_buckets or buckets or get_shuffle_partitions(spark)
        location = f"{data_dir}/{base_name}/{self._buckets}-buckets"
        location_hash = sha256(location.encode()).hexdigest()[:12]
        self.name = name or f"{base_name}_{location_hash}"
        if not spark.catalog.tableExists(self.name):
            bucket_keys = ", ".join(series.keys)
            statement = f"""
                CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) ({columns_ddl}, bar_month date) USING parquet
                PARTITIONED BY (bar_month) CLUSTERED BY ({bucket_keys}) SORTED BY ({bucket_keys}, {series.time})
                INTO {self._buckets} BUCKETS LOCATION :location COMMENT :tag"""
            spark.sql(
                statement,
                {"name": self.name, "location": location, "tag": location_hash},
            )
            if existing_buckets:
                spark.catalog.recoverPartitions(self.name)
        elif spark.catalog.getTable(self.name).description != location_hash:
            raise ValueError(f"the table {self.name} exists, but not in {location}")

    @classmethod
    def stored_buckets(
        cls, spark: SparkSession, data_dir: str, series: Series
    ) -> int | None:
        """Return the bucket count of the table in ``data_dir``, or None if there is no table."""
        paths = list_paths(
            spark, f"{data_dir}/{_TABLE_SPECS[series][0]}{cls._SUFFIX}/*-buckets"
        )
        return (
            int(paths[0].rpartition("/")[2].removesuffix("-buckets")) if paths else None
        )

    def read(self, start: date | None = None, end: date | None = None) -> DataFrame:
        """Read the bars from ``start`` to ``end`` inclusive."""
        bars = self._all()
        time_col = F.col(self._series.time)
        month_col = F.col("bar_month")
        if start is not None:
            bars = bars.filter(
                (time_col >= self._literal(start))
                & (month_col >= self._month_of(self._literal(start)))
            )
        if end is not None:
            bars = bars.filter(
                (time_col <= self._literal(end))
                & (month_col <= self._month_of(self._literal(end)))
            )
        return bars.drop("bar_month")

    def append(self, bars: DataFrame) -> None:
        """Idempotently append cleaned ``bars``, skipping keys that are already in the table.

        Existing rows are never updated. ``bars`` is evaluated twice; only the affected month partitions are scanned.
        """
        join_keys = [*self._series.keys, self._series.time, *self._VERSION]
        existing_bars = self._all()
        bars_with_month = bars.withColumn(
            "bar_month", self._month_of(F.col(self._series.time))
        )
        months = [
            month
            for (month,) in bars_with_month.select("bar_month").distinct().collect()
        ]
        new_bars = bars_with_month.join(
            existing_bars.filter(F.col("bar_month").isin(months)),
            join_keys,
            "left_anti",
        )
        new_bars.select(*existing_bars.columns).repartition(
            self._buckets, *self._series.keys
        ).write.insertInto(self.name)

    def _all(self) -> DataFrame:
        self._spark.catalog.refreshTable(self.name)
        return self._spark.table(self.name)

    def _literal(self, value: date) -> Column:
        if not isinstance(value, datetime):
            value = datetime(value.year, value.month, value.day)
        return (
            utc_day(timestamp_literal(value))
            if self._series == STOCK_SERIES
            else timestamp_literal(value)
        )

    def _month_of(self, time_col: Column) -> Column:
        return F.trunc(
            time_col if self._series == STOCK_SERIES else utc_day(time_col), "month"
        )


class VersionedBarTable(BarTable):
    """Bar table that supports corrections, late-arriving bars and point-in-time reads as of any load.

    Each load appends its bars with their ``row_id`` and its ``load_no``, without rewriting files. A bar therefore has
    at most one row per load, however often it was delivered. All versions of a bar are in the same bucket, so
    selecting the highest ``row_id`` needs no shuffle, and the result is independent of load order.
    """

    _SUFFIX = "_versions"
    _VERSION = ("row_id", "load_no")

    def load(self, bars: DataFrame, load_no: int) -> None:
        """Append cleaned ``bars`` as load ``load_no``. A retry adds only the rows that earlier attempts missed."""
        self.append(bars.withColumn("load_no", F.lit(load_no).cast("long")))

    def read(
        self,
        start: date | None = None,
        end: date | None = None,
        as_of: int = LATEST_LOAD_NO,
    ) -> DataFrame:
        """Read the latest version of each bar from ``start`` to ``end``, using loads up to and including ``as_of``."""
        return self._last_deliveries(
            super().read(start, end).filter(F.col("load_no") <= as_of)
        )

    def snapshots(self, *load_numbers: int) -> DataFrame:
        """Read a snapshot as of each of ``load_numbers`` in a single scan, identified by the ``as_of`` column."""
        versions = (
            super()
            .read()
            .withColumn("as_of", F.explode(F.lit(sorted(set(load_numbers)))))
        )
        return self._last_deliveries(
            versions.filter(F.col("load_no") <= F.col("as_of")), "as_of"
        )

    def _last_deliveries(self, versions: DataFrame, *extra_keys: str) -> DataFrame:
        return latest_per_key(
            versions.drop("load_no"),
            [*self._series.keys, *extra_keys, self._series.time],
            "row_id",
        )


def detect_table_type(
    spark: SparkSession, data_dir: str, series: Series
) -> type[BarTable] | None:
    """Return the class of the bar table in ``data_dir``, if any. ``VersionedBarTable`` takes precedence."""
    return next(
        (
            cls
            for cls in (VersionedBarTable, BarTable)
            if cls.stored_buckets(spark, data_dir, series)
        ),
        None,
    )
