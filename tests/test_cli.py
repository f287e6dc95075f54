"""Tests for the command-line interface."""

from datetime import datetime

import pyarrow.parquet as pq
import pytest

from tests.compare import assert_rows_equal
from tests.plain import stocks
from tests.plain.markets import rsi_grid_search
from tickloom import cli
from tickloom.sources.store import Table
from tickloom.sources.tables import read_table


def test_options_are_derived_from_job_keyword_arguments():
    command_line = "ma_window_search data --short-bounds 5 9 --start 2022-06-01T12:00"
    options = cli.build_parser().parse_args(command_line.split())
    assert (options.short_bounds, options.long_bounds, options.start) == (
        [5, 9],
        (20, 200),
        datetime(2022, 6, 1, 12),
    )


def test_every_job_has_help(capsys):
    parser = cli.build_parser()
    for name in cli.get_all_commands():
        with pytest.raises(SystemExit) as exc_info:
            parser.parse_args([name, "--help"])
        assert exc_info.value.code == 0 and "--save" in capsys.readouterr().out
    assert "stream_risk_monitor" in parser.format_help()


def test_multi_pass_grid_search_runs_and_saves_results(
    spark, tables, tmp_path, monkeypatch
):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    periods = (5, 9)
    overbought = range(60, 90, 5)
    oversold = range(10, 40, 5)
    arguments = [
        "--periods",
        *periods,
        "--overbought",
        *overbought,
        "--oversold",
        *oversold,
        "--save",
        tmp_path / "grid",
    ]
    cli.main(["rsi_grid_search", tables.folder, *map(str, arguments)])
    grid = [
        (period, high, low)
        for low in oversold
        for period in periods
        for high in overbought
    ]
    assert_rows_equal(pq.read_table(tmp_path / "grid"), rsi_grid_search(tables, grid))
