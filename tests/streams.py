"""Alternatives to a streaming job's default replay, each wrapped as a job for ``jobs.of``."""

from functools import partial

import pyarrow as pa
from pyspark.errors import StreamingQueryException

from tests.jobs import CRASH_MESSAGE, CRASHING
from tickloom.session import with_state_store
from tickloom.sources.tables import SCHEMAS
from tickloom.streaming.runner import run_available_now


def make_incremental_job(job, read_output, schemas=SCHEMAS, **deliveries):
    """Wrap ``job`` to restart for each input batch and return the ``read_output`` snapshot from each ``step``."""

    def run(spark, data_dir, *, output_dir):
        session, snapshots = with_state_store(spark), []
        for step, batches in enumerate(zip(*deliveries.values(), strict=True)):
            streams = []
            for name, rows in zip(deliveries, batches):
                input_dir = f"{output_dir}/inbox/{name}"
                session.createDataFrame(rows, schemas[name]).coalesce(1).write.parquet(
                    input_dir, "append"
                )
                streams.append(
                    session.readStream.schema(schemas[name]).parquet(input_dir)
                )
            run_available_now(session, job(*streams, output_dir), output_dir)
            snapshot = read_output(spark, output_dir).toArrow()
            snapshots.append(
                snapshot.add_column(0, "step", pa.repeat(step, len(snapshot)))
            )
        return spark.createDataFrame(pa.concat_tables(snapshots).combine_chunks())

    run.__name__ = f"stepwise_{job.__name__}"
    return run


def with_options(job, **options):
    """Return ``job`` with the given keyword options bound."""
    run = partial(job, **options)
    run.__name__ = "_".join([job.__name__, *options])
    return run


def crashing(job, **options):
    """Wrap ``job`` to restart after the failure injected into each table's write of the second batch."""

    def run(spark, data_dir, *, output_dir):
        for crash_count in range(20):
            try:
                result = job(
                    spark, data_dir, output_dir=f"{output_dir}/{CRASHING}", **options
                )
            except StreamingQueryException as error:
                assert CRASH_MESSAGE in str(error)
            else:
                assert crash_count
                return result

    run.__name__ = f"crashing_{job.__name__}"
    return run
