"""Compare corpus jobs with their equivalent SQL statements, run by DuckDB on the same files."""

import duckdb
import pyarrow.parquet as pq
import pytest

from tests.awkward import sample_dir
from tests.compare import assert_rows_equal, to_tuples
from tests.llm.corpus import (
    LOW_QUALITY_TEXTS,
    EDGE_CASE_ROWS,
    generate_text,
    write_documents,
)
from tickloom.llm import jobs, jobs_sql

SQL_BY_JOB = {
    jobs.quality_verdicts: jobs_sql.QUALITY_VERDICTS,
    jobs.repeated_passages: jobs_sql.REPEATED_PASSAGES,
}
SHARED_PASSAGE_ROWS = [
    (
        60 + i,
        f"{generate_text(i, 30)} {generate_text('quote', 20 + i)} {generate_text(-i, 9)}",
    )
    for i in range(4)
]


@pytest.fixture(scope="module", params=["odd", "sample"])
def data_dir(request, spark, tmp_path_factory):
    if request.param == "sample":
        return sample_dir()
    return write_documents(
        spark,
        tmp_path_factory.mktemp("corpus"),
        [*enumerate(LOW_QUALITY_TEXTS.values()), *SHARED_PASSAGE_ROWS, *EDGE_CASE_ROWS],
    )


@pytest.mark.parametrize("job", SQL_BY_JOB)
def test_job_matches_equivalent_sql(spark, data_dir, job):
    with duckdb.connect() as connection:
        connection.register("documents", pq.read_table(f"{data_dir}/documents.parquet"))
        expected = connection.sql(SQL_BY_JOB[job]).to_arrow_table()
    actual = job(spark, data_dir).toArrow()
    assert actual.column_names == expected.column_names
    assert_rows_equal(actual, to_tuples(expected))
