"""Helpers for parametrizing tests over jobs and datasets."""

import inspect
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from tests.plain.data import Tables, to_records
from tickloom.sources.store import KeyedTable, Table

# Under a directory with this name, each table's first attempt to write the second batch fails midway.
CRASHING = "crashing"
CRASH_MESSAGE = "simulated crash"


@dataclass
class Result:
    """The result of a job run, with its input tables and output directory."""

    spark: SparkSession
    job: Callable
    tables: Tables
    folder: str
    table: pa.Table

    @cached_property
    def rows(self):
        return to_records(self.table)

    def stored(self, name, key=None):
        """Read the rows of a table written by the job."""
        path = f"{self.folder}/{name}"
        table = KeyedTable(self.spark, path, key) if key else Table(self.spark, path)
        return to_records(table.read().toArrow())

    def again(self, **options):
        """Rerun the job, reusing the output directory if it has one."""
        return _run_job(
            self.job, self.spark, self.tables.folder, self.folder, **options
        )


def _run_job(job, spark, data_dir, default_output_dir, **options):
    if "output_dir" in inspect.signature(job).parameters:
        options = {"output_dir": default_output_dir, **options}
    return job(spark, data_dir, **options).toArrow()


@dataclass(frozen=True)
class Run:
    """A job and the name of the dataset to run it on."""

    job: Callable
    data: str

    def execute(self, spark, tables, output_dir) -> Result:
        return Result(
            spark,
            self.job,
            tables,
            str(output_dir),
            _run_job(self.job, spark, tables.folder, str(output_dir)),
        )


def of(*jobs, on=("awkward",)):
    """Parametrize a test's ``result`` fixture over every combination of job and dataset."""
    runs = [Run(job, dataset) for job in jobs for dataset in on]
    test_ids = [f"{run.job.__name__}-{run.data}" for run in runs]
    return pytest.mark.parametrize("result", runs, ids=test_ids, indirect=True)
