"""Tests for table storage, including failure handling, and for the input file readers."""

import json

import pytest
from pyspark.errors import StreamingQueryException

from tests.compare import assert_rows_equal, count_scanned_rows, to_tuples
from tests.plain.data import EPOCH, HOUR
from tickloom.plans import ingest
from tickloom.plans.inputs import InputTables
from tickloom.session import SETTINGS, TIMESTAMP_SETTING
from tickloom.sources import feeds
from tickloom.sources.formats import CSV, JSON, PARQUET
from tickloom.sources.store import KeyedTable, Table, scope_to_keys, scope_since
from tickloom.sources.tables import read_table, stream_table


def create_df(spark, *rows):
    return spark.createDataFrame(list(rows), "key string, time int, value int")


def content(df):
    return sorted(to_tuples(df.toArrow()))


def test_append_is_idempotent_per_label_and_ignores_uncommitted_parts(spark, tmp_path):
    Table(spark, str(tmp_path)).append(create_df(spark, ("a", 1, 1)), "first")
    no_success_marker = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": False}
    create_df(spark, ("half", 0, 0)).write.options(**no_success_marker).parquet(
        str(tmp_path / "00000001-second")
    )
    table = Table(spark, str(tmp_path))
    assert table.has("first") and not table.has("second")
    assert content(table.append(create_df(spark, ("other", 9, 9)), "first")) == [
        ("a", 1, 1)
    ]
    table.append(create_df(spark, ("b", 2, 2)), "second")
    assert content(Table(spark, str(tmp_path)).read()) == [("a", 1, 1), ("b", 2, 2)]
    table.replace(create_df(spark, ("c", 3, 3)))
    assert content(Table(spark, str(tmp_path)).read()) == [("c", 3, 3)]


def test_reading_unwritten_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Table(spark, str(tmp_path / "nothing")).read()


def test_sync_upserts_and_deletes_only_within_scope(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key", "time"], max_parts=2)
    table.upsert(
        create_df(
            spark, ("a", 1, 1), ("a", 2, 2), ("a", 3, None), ("a", 4, 4), ("b", 4, 4)
        ),
        "load",
    )
    scope = scope_since(create_df(spark, ("a", 2, 0)).drop("value"), "time")
    assert content(
        table.sync(create_df(spark, ("a", 2, None), ("a", 3, None)), scope)
    ) == [("a", 2, None)]
    table.sync(
        create_df(spark, ("b", 5, 5)),
        scope_to_keys(create_df(spark, ("b", 0, 0)).select("key")),
    )

    reopened = KeyedTable(spark, str(tmp_path), ["key", "time"])
    assert content(reopened.read()) == [
        ("a", 1, 1),
        ("a", 2, None),
        ("a", 3, None),
        ("b", 5, 5),
    ]
    assert reopened.has("load") and len(Table(spark, str(tmp_path)).folders) == 1


def test_compacting_recent_parts_preserves_older_tiers(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], max_parts=2)
    for key in "abcde":
        table.upsert(create_df(spark, (key, 0, 0)))
    table.sync(
        create_df(spark), scope_to_keys(create_df(spark, ("a", 0, 0)).select("key"))
    )
    tiers = [
        sorted(row.key for row in spark.read.parquet(f).collect())
        for f in Table(spark, str(tmp_path)).folders
    ]
    assert tiers == [["a", "b", "c"], ["a", "d", "e"]]
    assert content(table.read().select("key")) == [(key,) for key in "bcde"]


def test_upsert_keeps_highest_version_regardless_of_write_order(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], version="time", max_parts=1)
    for row in (("a", 5, 50), ("a", 9, 90), ("a", 7, 70)):
        table.upsert(create_df(spark, row))
    assert content(table.read()) == [("a", 9, 90)]


def test_reading_recent_rows_skips_older_files(spark, tmp_path):
    session = spark.newSession()
    session.conf.set(TIMESTAMP_SETTING, SETTINGS[TIMESTAMP_SETTING])
    session.conf.set("spark.sql.adaptive.enabled", False)
    df = session.range(3000).selectExpr(
        "id % 10 AS key", "timestamp_seconds(id) AS time"
    )
    table = KeyedTable(session, str(tmp_path), ["key", "time"])
    for part in range(3):
        table.upsert(df.filter(f"unix_seconds(time) div 1000 = {part}"))
    recent_df = table.read(scope_since(df.filter("unix_seconds(time) = 2900"), "time"))
    assert len(recent_df.collect()) == 10
    assert 100 <= count_scanned_rows(recent_df) <= 1000


def write_input_file(base_dir, filename, text):
    (base_dir / "in").mkdir(exist_ok=True)
    (base_dir / "in" / filename).write_text(text, newline="")
    return str(base_dir / "in")


def stored(spark, base_dir, table_name, column):
    return sorted(
        row[column] for row in Table(spark, f"{base_dir}/{table_name}").read().collect()
    )


def test_stock_files_are_merged_and_bad_records_quarantined(spark, tmp_path):
    header = "row_id,symbol,bar_date,open_price,high_price,low_price,close_price,volume,fetched_at"
    # Synthetic test data; the last line is deliberately malformed.
    lines = [
        '1,"A,B",2023-01-02,1,2,1,1.5,10,2023-01-02T22:00:00Z',
        '3,"A,B",2023-01-02,1,2,1,0,10,2023-01-04T22:00:00Z',
        "4,C,yesterday,1,2,1,1,10,2023-01-04T22:00:00Z",
    ]
    write_input_file(tmp_path, "a.csv", "\n".join([header, *lines]))
    path = write_input_file(
        tmp_path,
        "b.csv",
        f'{header}\r\n2,"A,B",2023-01-02,1,2,1,1.75,10,2023-01-03T22:00:00Z\r\n',
    )
    for _ in range(2):
        bars_df = ingest.ingest_stock_bars(
            feeds.read_stock_bar_files(spark, path), str(tmp_path)
        )
        assert content(bars_df.select("symbol", "row_id", "close_price")) == [
            ("A,B", 2, 1.75)
        ]
        assert stored(spark, tmp_path, "quarantine", "reason") == ["bad_close_price"]
        assert stored(spark, tmp_path, "unreadable", "unreadable") == lines[-1:]


def test_large_price_file_is_split_into_multiple_partitions(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "10k")
    lines = [f"{n},A,2023-01-02,1,2,1,1.5,10,2023-01-02T22:00:00Z" for n in range(1000)]
    df = feeds.read_stock_bar_files(
        session, write_input_file(tmp_path, "a.csv", "\n".join(["header", *lines]))
    )
    assert df.count() == 1000 and df.rdd.getNumPartitions() >= 4


def test_news_responses_are_flattened_and_deduplicated(spark, tmp_path):
    # Synthetic test articles.
    articles = [
        {
            "article_id": 1,
            "title": "Up\n",
            "description": "",
            "scores": {"positive": 2.0},
        },
        {"article_id": 2, "description": "Only text"},
        {"article_id": 3},
    ]
    responses = [
        json.dumps({"symbol": "A", "articles": batch})
        for batch in (articles, articles[:1], [])
    ]
    path = write_input_file(
        tmp_path, "news.json", "\n".join([*responses, '{"symbol": "cut'])
    )
    for _ in range(2):
        news_df = ingest.ingest_news(
            feeds.read_news_responses(spark, path), str(tmp_path)
        )
        assert content(news_df.select("article_id", "article_text", "positive")) == [
            (1, "Up\n ", 2),
            (2, "Only text", None),
        ]
        assert stored(spark, tmp_path, "quarantine", "article_id") == [3]
        assert stored(spark, tmp_path, "unreadable", "unreadable") == [
            '{"symbol": "cut'
        ]


def test_later_poll_overwrites_overlapping_bars(spark, tmp_path):
    market = {"venue": "v", "symbol": "A/B", "fetched_at": "2023-01-01T00:00:00Z"}
    polls = [
        {
            **market,
            "poll_id": 2,
            "rows": [
                [3_600_000, 1, 3, 1, 3, 9],
                [7_200_000, 1, 2],
                [None, 1, 1, 1, 1, 1],
            ],
        },
        {
            **market,
            "poll_id": 1,
            "rows": [[0, 1, 2, 1, 1.5, 5], [3_600_000, 1, 2, 1, 2, 4]],
        },
    ]
    path = write_input_file(tmp_path, "polls.json", "\n".join(map(json.dumps, polls)))
    bars_df = ingest.merge_polls(
        feeds.read_candle_responses(spark, path), str(tmp_path)
    )
    assert content(bars_df.select("bar_time", "close_price")) == [
        (EPOCH, 1.5),
        (EPOCH + HOUR, 3.0),
    ]
    assert stored(spark, tmp_path, "quarantine", "reason") == ["bad_low_price"]
    assert len(stored(spark, tmp_path, "unreadable", "unreadable")) == 1


def test_run_configs_are_resolved_against_stock_bars(spark, tables, tmp_path):
    dates = {"start_date": "2020-01-01", "end_date": "2030-01-01"}
    write_input_file(
        tmp_path,
        "a.json",
        json.dumps(
            {"portfolio_id": 1, "symbols": ["SHORT", "short"], **dates}, indent=2
        ),
    )
    path = write_input_file(
        tmp_path,
        "b.json",
        json.dumps({"portfolio_id": 2, "symbols": [], **dates}, indent=2),
    )
    configs_df = feeds.read_run_configs(spark, path, one_per_file=True)
    resolved_df = ingest.load_run_configs(
        configs_df, InputTables(spark, tables.folder).stock_bars(), str(tmp_path)
    )
    actual_df = resolved_df.select(
        "symbol", "start_weight", "bar_count", "status", "max_var"
    )
    assert content(actual_df) == [
        ("SHORT", 0.5, 3, "ok", None),
        ("short", 0.5, 0, "no_data", None),
    ]
    assert stored(spark, tmp_path, "unusable", "reason") == ["no_symbols"]


def drain_stream(stream_df, output_dir):
    writer = stream_df.writeStream.trigger(availableNow=True)
    writer.start(
        f"{output_dir}/rows", "parquet", checkpointLocation=f"{output_dir}/progress"
    ).awaitTermination()
    return stream_df.sparkSession.read.parquet(f"{output_dir}/rows").toArrow()


@pytest.mark.parametrize("source", [PARQUET, CSV, JSON], ids=lambda source: source.name)
def test_stream_reads_same_rows_from_every_format(spark, tables, tmp_path, source):
    trades_df = read_table(spark, tables.folder, "bot_trades")
    source.write(trades_df, f"{tmp_path}/inbox")
    stream_df = stream_table(spark, f"{tmp_path}/inbox", "bot_trades", source)
    assert_rows_equal(drain_stream(stream_df, tmp_path), to_tuples(trades_df.toArrow()))


def test_stream_fails_on_malformed_record(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    # Synthetic test record, deliberately truncated.
    (tmp_path / "inbox" / "ticks.json").write_text('{"tick_id": 1, "venue": "v')
    with pytest.raises(StreamingQueryException, match="ticks.json"):
        drain_stream(stream_table(spark, f"{tmp_path}/inbox", "ticks", JSON), tmp_path)


# Synthetic test data: ticks 1 and 4 are valid, 2 is deliberately truncated and 3 has no timestamp.
MALFORMED_TICKS = {
    "csv": ["1,v,s,5,10.0,1.0", '2,"v', "3,v,s,,99.0,1.0", "4,v,s,9,12.0,1.0"],
    "json": [
        '{"tick_id": 1, "venue": "v", "symbol": "s", "tick_ms": 5, "price": 10.0}',
        '{"tick_id": 2, "venue": "v',
        '{"tick_id": 3, "venue": "v", "symbol": "s", "price": 99.0}',
        '{"tick_id": 4, "venue": "v", "symbol": "s", "tick_ms": 9, "price": 12.0}',
    ],
}
