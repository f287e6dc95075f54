"""Helpers for running streaming jobs and replaying recorded tables through them."""

from collections.abc import Callable, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tickloom.operators.scaling.joins import union_all
from tickloom.session import materialize
from tickloom.sources.store import Table
from tickloom.sources.tables import read_table

DEFAULT_DELIVERIES = 3

# A streaming job takes input streams and an output folder. It returns a writer with no trigger
# set, or a list of such stages, each of which reads the output of earlier stages.
# When restarted on the same folder, it resumes from its checkpoints.
Stages = DataStreamWriter | list[DataStreamWriter]
StreamJob = Callable[..., Stages]


def on_each_batch(
    folder: str,
    handler: Callable[..., None],
    *streams: DataFrame,
    checkpoint: bool = True,
) -> DataStreamWriter:
    """Call ``handler(label, *batches)`` with each micro-batch of the streams.

    Spark retries a failed batch under the same label, and table writes are idempotent per label,
    which together gives exactly-once results. The streams themselves are stateless.
    With ``checkpoint``, each batch is materialized, so reusing it reads the source only once.
    Corrupt records, marked ``unreadable`` by a stream, go to the table of that name instead of to ``handler``.
    """
    names = [f"input_{index}" for index in range(len(streams))]
    merged = union_all(
        s.select(F.struct("*").alias(name)) for s, name in zip(streams, names)
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        df = materialize(batch_df) if checkpoint else batch_df
        label = f"batch-{batch_id}"
        inputs = [
            df.filter(F.col(name).isNotNull()).select(f"{name}.*") for name in names
        ]
        handler(
            label, *_quarantine_corrupt_records(inputs, f"{folder}/unreadable", label)
        )

    return merged.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", f"{folder}/checkpoint"
    )


def batch_stage(
    stream: DataFrame, folder: str, name: str, handler: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Build a stage that calls ``handler`` with each micro-batch and its ID, which is stable across retries.

    The batch is cached rather than checkpointed. It is always fully evaluated, so upstream stateful operators
    advance even if ``handler`` skips an already processed batch. Corrupt records go to ``<name>_unreadable``.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        try:
            batch_df.persist().count()
            (valid_df,) = _quarantine_corrupt_records(
                [batch_df], f"{folder}/{name}_unreadable", f"batch-{batch_id}"
            )
            handler(valid_df, batch_id)
        finally:
            batch_df.unpersist()

    return stream.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", f"{folder}/checkpoints/{name}"
    )


def append_stage(stream: DataFrame, folder: str, name: str) -> DataStreamWriter:
    """Build a stage that appends each streaming row exactly once to the Parquet folder ``name``."""
    writer = stream.writeStream.outputMode("append").format("parquet")
    return writer.options(
        path=f"{folder}/{name}", checkpointLocation=f"{folder}/checkpoints/{name}"
    )


def get_state_metrics(query: StreamingQuery) -> list[dict]:
    """Return the state, evicted and dropped row counts for each recent batch and stateful operator."""
    return [
        {
            "batch": progress.batchId,
            "operator": operator.operatorName,
            "state_rows": operator.numRowsTotal,
            "evicted": operator.numRowsRemoved,
            "dropped_late": operator.numRowsDroppedByWatermark,
            "dropped_repeats": operator.customMetrics.get("numDroppedDuplicateRows", 0),
        }
        for progress in query.recentProgress
        for operator in progress.stateOperators
    ]


def run_available_now(spark: SparkSession, stages: Stages, folder: str) -> None:
    """Run each stage on the available input and append its ``get_state_metrics`` to the ``progress`` folder.

    Jobs quarantine late rows before they reach a watermark. If a watermark still drops a row, the input
    arrived out of order and a ``ValueError`` is raised.
    """
    for stage in stages if isinstance(stages, list) else [stages]:
        query = stage.trigger(availableNow=True).start()
        query.awaitTermination()
        if metrics := get_state_metrics(query):
            spark.createDataFrame(pa.Table.from_pylist(metrics)).write.parquet(
                f"{folder}/progress", "append"
            )
        if dropped_count := sum(operator["dropped_late"] for operator in metrics):
            raise ValueError(
                f"{dropped_count} rows arrived out of order and fell behind the watermark"
            )


def _quarantine_corrupt_records(
    inputs: list[DataFrame], path: str, label: str
) -> list[DataFrame]:
    """Write each corrupt ``record`` with the index of its ``stream`` and return the remaining rows."""
    valid_dfs, corrupt_dfs = [], []
    for index, df in enumerate(inputs):
        if "unreadable" in df.columns:
            corrupt_dfs.append(
                df.select(
                    F.lit(index).alias("stream"), F.col("unreadable").alias("record")
                ).dropna()
            )
            df = df.filter(F.isnull("unreadable")).drop("unreadable")
        valid_dfs.append(df)
    if corrupt_dfs:
        Table(inputs[0].sparkSession, path).append(union_all(corrupt_dfs), label)
    return valid_dfs


def replay(
    job: StreamJob,
    folder: str,
    sources: Mapping[str, tuple[DataFrame, Column]],
    deliveries: int,
) -> None:
    """Feed recorded rows to ``job`` in several deliveries, ordered by an integer column.

    The job is started for each delivery and stops when it has caught up, as it would on a schedule.
    Replaying into the same folder again delivers only what is missing.
    """
    if deliveries < 1:
        raise ValueError("a replay needs at least one delivery")
    feeds = []
    for name, (df, arrival_order) in sources.items():
        low, high = (
            bound or 0
            for bound in df.agg(F.min(arrival_order), F.max(arrival_order)).first()
        )
        starts = [
            low + (high - low + 1) * index // deliveries for index in range(deliveries)
        ]
        ends = [start - 1 for start in starts[1:]] + [high]
        chunks = [
            df.filter(arrival_order.between(start, end))
            for start, end in zip(starts, ends)
        ]
        feeds.append((Table(df.sparkSession, f"{folder}/inbox/{name}"), chunks))

    for index in range(deliveries):
        streams = []
        for inbox, chunks in feeds:
            inbox.append(chunks[index], f"delivery-{index}")
            streams.append(
                inbox.spark.readStream.schema(chunks[index].schema).parquet(
                    f"{inbox.path}/*"
                )
            )
        run_available_now(streams[0].sparkSession, job(*streams, folder), folder)


def replay_tables(
    job: StreamJob,
    spark: SparkSession,
    data_dir: str,
    folder: str,
    deliveries: int,
    *table_names: str,
) -> None:
    """Replay input tables ordered by their first column, the ID assigned at ingestion."""
    tables = {name: read_table(spark, data_dir, name) for name in table_names}
    replay(
        job,
        folder,
        {name: (df, F.col(df.columns[0])) for name, df in tables.items()},
        deliveries,
    )
