"""Batch and streaming Spark data source for exchanges that serve bars with cursor-based pagination.

Each task queries the exchange directly for its partition of the markets. The market list is passed to tasks as
files in the shared directory, which must be readable by Arrow. Filters on ``venue``, ``symbol`` and ``open_ms``
are pushed down, so no pages are requested for other markets or time ranges.
"""

import uuid
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field, replace
from hashlib import sha256
from itertools import count, islice
from typing import Protocol

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, datasource
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceStreamReader,
    Filter,
    InputPartition,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickloom.functions.series import MARKET_SERIES
from tickloom.operators.prices.bars import PRICE_COLUMNS
from tickloom.session import get_job_dir, get_shuffle_partitions

PAGE_SIZE = 1000
PAGED_BARS_SCHEMA = f"venue string, symbol string, page int, open_ms bigint, {' double, '.join(PRICE_COLUMNS)} double, volume double"

_MAX_TIMESTAMP_MS = 2**63 - 1
# Inclusive lower and upper bounds of each ``open_ms`` filter type, as millisecond offsets from the filter value.
_TIME_FILTER_OFFSETS = {
    datasource.EqualTo: (0, 0),
    datasource.GreaterThan: (1, None),
    datasource.GreaterThanOrEqual: (0, None),
    datasource.LessThan: (None, -1),
    datasource.LessThanOrEqual: (None, 0),
}


class Exchange(Protocol):
    """Exchange client interface. Clients are serialized to executors, and page requests may be retried on failure."""

    def page(self, venue: str, symbol: str, cursor_ms: int, limit: int) -> pa.Table:
        """Fetch up to ``limit`` bars starting at the cursor, in time order: ``open_ms``, prices and ``volume``."""

    def final_before(self) -> int:
        """Return the epoch millisecond before which no bars will be added or changed. Only used for streaming."""


@dataclass(frozen=True)
class ArchiveExchange:
    """Exchange backed by Parquet files of deduplicated historical bars, partitioned by ``market_partition``."""

    folder: str
    until_ms: int = _MAX_TIMESTAMP_MS

    def page(self, venue: str, symbol: str, cursor_ms: int, limit: int) -> pa.Table:
        market_hash = sha256(f"{len(venue)}:{venue}:{symbol}".encode()).hexdigest()
        time_filter = (pc.field("open_ms") >= cursor_ms) & (
            pc.field("open_ms") < self.until_ms
        )
        try:
            return pq.read_table(
                f"{self.folder}/market={market_hash}", filters=time_filter
            ).sort_by("open_ms")[:limit]
        except FileNotFoundError:
            return pa.table({})

    def final_before(self) -> int:
        return self.until_ms


def market_partition() -> Column:
    """Return the partition column for ``ArchiveExchange`` files."""
    return F.sha2(F.concat_ws(":", F.length("venue"), *MARKET_SERIES.keys), 256).alias(
        "market"
    )


def read_exchange(
    exchange: Exchange,
    cursors: DataFrame,
    page_size: int = PAGE_SIZE,
    max_pages: int | None = None,
) -> DataFrame:
    """Read bars for each market in ``cursors``, starting at its ``cursor_ms`` and numbering pages from its ``page``.

    The cursor advances to one millisecond after the last bar. Pagination stops only at an empty page or ``max_pages``.
    Spark retains pushed-down filters on the source, so call this again for each read with different filters.
    """
    return cursors.sparkSession.read.format(
        _register(exchange, cursors, page_size, max_pages)
    ).load()


def poll_exchange(
    exchange: Exchange, cursors: DataFrame, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Streaming version of ``read_exchange``. Each micro-batch contains the bars finalized since the previous one."""
    return cursors.sparkSession.readStream.format(
        _register(exchange, cursors, page_size, None)
    ).load()


@dataclass(frozen=True)
class _Request:
    """Read request for the markets in ``files``, restricted to the ``allowed`` key values and a time range."""

    exchange: Exchange
    layout: pa.Schema
    files: Sequence[str]
    page_size: int
    max_pages: int | None
    allowed: dict[str, frozenset] = field(default_factory=dict)
    first_ms: int = -_MAX_TIMESTAMP_MS
    last_ms: int = _MAX_TIMESTAMP_MS

    def within(self, first_ms: int, last_ms: int) -> "_Request":
        return replace(
            self,
            first_ms=max(self.first_ms, first_ms),
            last_ms=min(self.last_ms, last_ms),
        )

    def narrowed(self, predicate: Filter) -> "_Request":
        col_name, *_ = getattr(predicate, "attribute", [None])
        if col_name == "open_ms" and type(predicate) in _TIME_FILTER_OFFSETS:
            bounds = zip(
                _TIME_FILTER_OFFSETS[type(predicate)], (self.first_ms, self.last_ms)
            )
            return self.within(
                *(
                    bound if offset is None else predicate.value + offset
                    for offset, bound in bounds
                )
            )
        if col_name in MARKET_SERIES.keys and isinstance(
            predicate, datasource.EqualTo | datasource.In
        ):
            values = frozenset(
                predicate.value
                if isinstance(predicate, datasource.In)
                else [predicate.value]
            )
            return replace(
                self,
                allowed=self.allowed
                | {col_name: self.allowed.get(col_name, values) & values},
            )
        return self

    def partitions(self) -> list[InputPartition]:
        file_groups = [[file] for file in self.files] or [[]]
        return [InputPartition(replace(self, files=group)) for group in file_groups]

    def batches(self) -> Iterator[pa.RecordBatch]:
        for file in self.files:
            for market in pq.read_table(file, partitioning=None).to_pylist():
                if all(market[name] in values for name, values in self.allowed.items()):
                    yield from filter(
                        len, islice(self._pages(**market), self.max_pages)
                    )

    def _pages(
        self, venue: str, symbol: str, page: int, cursor_ms: int
    ) -> Iterator[pa.RecordBatch]:
        cursor_ms = max(cursor_ms, self.first_ms)
        page_numbers = count(page)
        while cursor_ms <= self.last_ms and (
            bars := self.exchange.page(venue, symbol, cursor_ms, self.page_size)
        ):
            open_times = bars["open_ms"].to_numpy()
            if open_times[0] < cursor_ms or (open_times[1:] <= open_times[:-1]).any():
                raise ValueError(
                    f"the page of {symbol!r} on {venue!r} does not rise from its cursor {cursor_ms}"
                )
            cursor_ms, bars = int(open_times[-1]) + 1, bars.filter(
                open_times <= self.last_ms
            )
            page_metadata = {
                "venue": venue,
                "symbol": symbol,
                "page": next(page_numbers),
            }
            columns = [pa.repeat(value, len(bars)) for value in page_metadata.values()]
            columns += [
                bars[name].combine_chunks()
                for name in self.layout.names[len(page_metadata) :]
            ]
            yield pa.record_batch(columns, self.layout.names).cast(self.layout)


class _PageReader(DataSourceReader):
    def __init__(self, request: _Request):
        self._request = request

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        for predicate in filters:
            self._request = self._request.narrowed(predicate)
        return filters

    def partitions(self) -> list[InputPartition]:
        return self._request.partitions()

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        return partition.value.batches()


class _PollReader(DataSourceStreamReader):
    """Stream reader that uses one timestamp offset for all markets, so offsets stay small and batches replayable."""

    def __init__(self, request: _Request):
        self._request = request

    def initialOffset(self) -> dict:
        return {"before_ms": -_MAX_TIMESTAMP_MS}

    def latestOffset(self) -> dict:
        return {"before_ms": self._request.exchange.final_before()}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        return self._request.within(
            start["before_ms"], end["before_ms"] - 1
        ).partitions()

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        return partition.value.batches()


def _register(
    exchange: Exchange, cursors: DataFrame, page_size: int, max_pages: int | None
) -> str:
    """Register a data source for the markets in ``cursors`` and return its name."""
    if page_size < 1:
        raise ValueError("a page must hold at least one bar")
    spark = cursors.sparkSession
    source_name = f"exchange_{uuid.uuid4().hex}"
    markets = cursors.select(*MARKET_SERIES.keys, "page", "cursor_ms")
    cursors_dir = get_job_dir(spark, "cursors")
    # Hash the keys: Spark drops a repartition on them after a ``distinct``, then coalesces the few rows into one file.
    markets.repartition(
        get_shuffle_partitions(spark), F.xxhash64(*MARKET_SERIES.keys)
    ).write.parquet(cursors_dir)
    files = sorted(spark.read.schema(markets.schema).parquet(cursors_dir).inputFiles())
    request = _Request(
        exchange,
        to_arrow_schema(StructType.fromDDL(PAGED_BARS_SCHEMA)),
        files,
        page_size,
        max_pages,
    )

    class ExchangeSource(DataSource):
        @classmethod
        def name(cls) -> str:
            return source_name

        def schema(self) -> str:
            return PAGED_BARS_SCHEMA

        def reader(self, schema: StructType) -> DataSourceReader:
            return _PageReader(request)

        def streamReader(self, schema: StructType) -> DataSourceStreamReader:
            return _PollReader(request)

    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(ExchangeSource)
    return source_name
