"""Materialize intermediate tables in the shared directory to truncate lineage and survive executor loss."""

import atexit
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial
from itertools import count
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from tickloom.session import get_job_dir

SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Store = Callable[[DataFrame], DataFrame]

# Per session: the number of active writers and the original config value to restore.
_WRITERS: dict[SparkSession, tuple[int, str]] = {}
_WRITERS_LOCK = Lock()


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup for queries that finish within this context.

    The setting is session-wide, so the first concurrent context enables it and the last to exit restores it.
    """
    with _WRITERS_LOCK:
        n_writers, original_value = _WRITERS.get(spark) or (
            0,
            spark.conf.get(SHUFFLE_CLEANUP_KEY),
        )
        spark.conf.set(SHUFFLE_CLEANUP_KEY, "true")
        _WRITERS[spark] = n_writers + 1, original_value
    try:
        yield
    finally:
        with _WRITERS_LOCK:
            n_writers, original_value = _WRITERS.pop(spark)
            if n_writers > 1:
                _WRITERS[spark] = n_writers - 1, original_value
            else:
                spark.conf.set(SHUFFLE_CLEANUP_KEY, original_value)


def materialize_at(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to the new directory ``path``, clean up its shuffle files and read it back."""
    with freeing_shuffles(df.sparkSession):
        df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _create_scratch_dir(
    spark: SparkSession, job: str
) -> tuple[str, Callable[[], bool]]:
    """Return a unique path in the shared directory and a cleanup function that works even after the session stops."""
    scratch_dir = get_job_dir(spark, job)
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(scratch_dir)
    return scratch_dir, partial(
        hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete,
        hadoop_path,
        True,
    )


def materialize_result(df: DataFrame, job: str) -> DataFrame:
    """Materialize a result for the caller in a dedicated directory that is deleted at process exit."""
    scratch_dir, cleanup = _create_scratch_dir(df.sparkSession, job)
    atexit.register(cleanup)
    return materialize_at(df, scratch_dir)


@contextmanager
def scratch(spark: SparkSession, job: str) -> Iterator[Store]:
    """Yield a function that materializes DataFrames in a temporary directory, deleted when the context exits."""
    (scratch_dir, cleanup), counter = _create_scratch_dir(spark, job), count()
    try:
        yield lambda df: materialize_at(df, f"{scratch_dir}/{next(counter)}")
    finally:
        cleanup()
