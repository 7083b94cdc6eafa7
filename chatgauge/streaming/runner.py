"""Helpers for starting and awaiting streaming queries.

Every streaming job accepts `every`, a trigger interval such as "5 seconds". If it is omitted, the
job processes all available data and stops (`availableNow`); the next run resumes from there.
"""

import threading
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from chatgauge.folders import is_local, create_scratch_dir
from chatgauge.session import is_cluster

# RocksDB spills large state to disk; changelog checkpointing uploads only each batch's changes.
STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_ONE_START_AT_A_TIME = threading.Lock()
_PLAIN_CHECKPOINT_FILES = "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs while a starting query copies them."""
    with _ONE_START_AT_A_TIME:
        unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


def _start_query(
    spark: SparkSession, writer: DataStreamWriter, checkpoint: str, every: str | None
) -> StreamingQuery:
    settings = {
        # The state partition count is fixed on the first run, and AQE does not adjust it.
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism),
        # Merge sessions locally to avoid shuffling every message of a hot channel to one task.
        "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
        # On-heap state would otherwise retain closed windows for an extra micro-batch.
        "spark.sql.streaming.maxBatchesToRetainInMemory": "1",
    }
    if is_cluster(spark):
        settings |= STATE_ON_DISK
    if is_local(spark, checkpoint):
        # On a local filesystem, the default manager spawns several processes per committed file.
        settings["spark.sql.streaming.checkpointFileManagerClass"] = (
            _PLAIN_CHECKPOINT_FILES
        )
    trigger = {"processingTime": every} if every else {"availableNow": True}
    with _temporary_conf_defaults(spark, settings):
        return (
            writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()
        )


def start_foreach_batch(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], object],
    checkpoint: str,
    every: str | None = None,
    mode: str = "append",
) -> StreamingQuery:
    """Start a `foreachBatch` query. `process_batch` must be idempotent, as batches may replay."""
    writer = stream.writeStream.outputMode(mode).foreachBatch(process_batch)
    return _start_query(stream.sparkSession, writer, checkpoint, every)


def start_parquet_sink(
    stream: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Append a stream to the Parquet table `<folder>/rows` with exactly-once semantics."""
    writer = stream.writeStream.format("parquet").option("path", f"{folder}/rows")
    return _start_query(stream.sparkSession, writer, f"{folder}/checkpoint", every)


def read_committed_rows(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Read the rows that `start_parquet_sink` has committed so far."""
    return spark.read.schema(schema).parquet(f"{folder}/rows")


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse within a micro-batch and unpersist it on exit."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


@contextmanager
def ticking(
    spark: SparkSession, action: Callable[[], object], every: str
) -> Iterator[StreamingQuery]:
    """Call `action` at each interval until the context exits, then wait for any in-flight call."""
    action_lock = threading.Lock()
    stop_event = threading.Event()

    def on_tick(*_) -> None:
        with action_lock:
            if not stop_event.is_set():
                action()

    ticks = spark.readStream.format("rate-micro-batch").load(rowsPerBatch=1)
    timer = start_foreach_batch(ticks, on_tick, create_scratch_dir(spark), every)
    try:
        yield timer
    finally:
        stop_event.set()
        with action_lock:
            error = timer.exception()
        timer.stop()
    if error:
        raise error


def await_all(*queries: StreamingQuery, beside: Sequence[StreamingQuery] = ()) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error.

    Background queries in `beside` are not awaited, but their failures propagate in the same way.
    """
    try:
        running = list(queries)
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
            for query in beside:
                if error := query.exception():
                    raise error
    finally:
        for query in queries:
            query.stop()
