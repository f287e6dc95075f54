"""Spark session setup and shared storage for intermediate job results."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
TIMESTAMP_SETTING = "spark.sql.parquet.outputTimestampType"

# Keep streaming state on disk in RocksDB and checkpoint only the changelog for each micro-batch.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# These settings only tune performance and scalability; they do not affect results.
SETTINGS = {
    **STATE_SETTINGS,
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The default timestamp encoding has no statistics, which prevents file skipping on time filters.
    TIMESTAMP_SETTING: "TIMESTAMP_MICROS",
    # Streams checkpoint intermediate results in every micro-batch; let Spark clean up unreferenced ones.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Window-heavy plans generate far more classes than the default codegen cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "tickloom", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with ``SETTINGS`` and any overrides; resource sizing is left to the cluster."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def with_state_store(spark: SparkSession) -> SparkSession:
    """Return a new session with the config of ``spark`` plus ``STATE_SETTINGS``, leaving ``spark`` unchanged."""
    session = spark.newSession()
    inherited_conf = session.conf.getAll
    for key, value in (spark.conf.getAll | STATE_SETTINGS).items():
        if inherited_conf.get(key) != value:
            session.conf.set(key, value)
    return session


def get_shared_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory, which all executors must be able to access.

    Only local sessions may leave it unset; they get a temporary directory that is deleted on exit.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if shared_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="tickloom-")
        atexit.register(shutil.rmtree, shared_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def get_job_dir(
    spark: SparkSession, job_name: str, output_dir: str | None = None
) -> str:
    """Return ``output_dir`` if given, otherwise a unique path for the job under the shared directory."""
    if output_dir is not None:
        return output_dir.rstrip("/")
    return f"{get_shared_dir(spark)}/{job_name}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared directory so the result can be reused even after executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Run ``materialize`` on independent DataFrames concurrently."""
    return run_concurrently(
        dfs[0].sparkSession, [partial(materialize, df) for df in dfs]
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently[T](
    spark: SparkSession, tasks: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark jobs concurrently in a thread pool to use otherwise idle cores."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(task)) for task in tasks
        ]
        return [future.result() for future in futures]
