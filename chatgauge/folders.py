"""Hadoop file system helpers and scratch storage for intermediate tables."""

import re
import tempfile
import uuid
from collections import deque
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from chatgauge.session import is_cluster

# Matches Spark's default minimum file split size.
_SMALL_ROW_GROUP_BYTES = 4 * 2**20


def _get_java_class(spark: SparkSession, name: str):
    """Look up a JVM class. PySpark has no file system API, so this module uses Hadoop's."""
    return getattr(spark._jvm, name)


def _resolve(spark: SparkSession, path: str):
    hadoop_path = _get_java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def is_local(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is on the local file system."""
    return _resolve(spark, path)[0].getUri().getScheme() == "file"


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def ensure(spark: SparkSession, path: str) -> str:
    """Create the folder if it is missing, and return its path."""
    fs, hadoop_path = _resolve(spark, path)
    fs.mkdirs(hadoop_path)
    return path


def list_partition_values(spark: SparkSession, path: str, column: str) -> list[str]:
    """Return the sorted values of the `column=value` partitions directly under `path`."""
    fs, hadoop_path = _resolve(spark, path)
    if not fs.exists(hadoop_path):
        return []
    children = _get_java_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        fs.listStatus(hadoop_path)
    )
    # A streaming table has thousands of parts, so fetch their paths in one JVM call, as "{a,b}".
    listing = _get_java_class(spark, "org.apache.commons.lang3.ArrayUtils").toString(
        children
    )
    return sorted(re.findall(f"/{column}=([^/,}}]*)[,}}]", listing))


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a folder so that it becomes visible atomically. `target` must not exist."""
    fs, target_path = _resolve(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(f"{target} already exists; is another writer running?")
    fs.mkdirs(target_path.getParent())
    if not fs.rename(_resolve(spark, source)[1], target_path):
        raise OSError(f"could not rename {source} to {target}")


@contextmanager
def staging(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a new staging path that Spark readers ignore. Anything left there is deleted on exit."""
    path = f"{parent}/_staging-{uuid.uuid4().hex}"
    try:
        yield path
    finally:
        fs, hadoop_path = _resolve(spark, path)
        fs.delete(hadoop_path, True)


class FolderPublisher:
    """Publishes folders by renaming them, and only deletes folders that it published."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark, self._published = spark, set()

    def publish(self, source: str, target: str) -> None:
        """Rename a folder written by this run to `target`, which must not exist."""
        move(self._spark, source, target)
        self._published.add(target)

    def remove(self, path: str) -> None:
        """Delete a folder if this instance published it."""
        if path in self._published:
            self._published.remove(path)
            fs, hadoop_path = _resolve(self._spark, path)
            fs.delete(hadoop_path, True)


class RollingFolderPublisher:
    """Publishes folders and retains the latest `kept`. Only deletes folders that it published."""

    def __init__(self, spark: SparkSession, kept: int) -> None:
        self._spark = spark
        self._kept = kept
        self._own = FolderPublisher(spark)
        self._order = deque()

    def add(self, target: str, write_fn: Callable[[str], object]) -> None:
        """Call `write_fn` on a staging path, then publish it atomically at the new path `target`."""
        with staging(self._spark, target.rpartition("/")[0]) as staging_path:
            write_fn(staging_path)
            self._own.publish(staging_path, target)
        self._order.append(target)
        if len(self._order) > self._kept:
            self._own.remove(self._order.popleft())


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if is_cluster(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="chatgauge-"))
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession) -> str:
    """A new folder under `spark.checkpoint.dir` that lasts as long as the application."""
    path = ensure(
        spark, f"{_get_checkpoint_root(spark).rstrip('/')}/chatgauge-{uuid.uuid4().hex}"
    )
    fs, hadoop_path = _resolve(spark, path)
    fs.deleteOnExit(hadoop_path)
    return path


def repartition_for_write(rows: DataFrame, column: str) -> DataFrame:
    """Rebalance rows for a write partitioned by `column`. No-op unless running on a cluster.

    Each task writes one file per partition value it holds, which on a cluster produces millions of
    small files. Rebalancing first assigns tasks to each value in proportion to its data size.
    """
    return rows.hint("rebalance", column) if is_cluster(rows.sparkSession) else rows


def parquet_writer(rows: DataFrame) -> DataFrameWriter:
    """Return a writer that skips dictionary encoding for timestamps: it is slow and few repeat."""
    ts_cols = (name for name, dtype in rows.dtypes if dtype == "timestamp")
    return rows.write.options(
        **{f"parquet.enable.dictionary#{name}": False for name in ts_cols}
    )


def partitioned_writer(rows: DataFrame, column: str) -> DataFrameWriter:
    """Return a `parquet_writer` partitioned by `column`, with small row groups for parallel reads.

    `repartition_for_write` produces few files, and a row group cannot be split across tasks. With
    the default row group size, most cores would idle while a few parse and decode all the rows.
    """
    writer = parquet_writer(rows).option("parquet.block.size", _SMALL_ROW_GROUP_BYTES)
    return writer.partitionBy(column)


def _write_and_reload(rows: DataFrame, path: str) -> DataFrame:
    parquet_writer(rows).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to a scratch table and read them back, so they are computed only once.

    Unlike caching, this survives executor loss, truncates the lineage, and gives the planner
    accurate size statistics.
    """
    return _write_and_reload(rows, f"{create_scratch_dir(rows.sparkSession)}/rows")


class IterationCheckpoint:
    """Checkpoints an iterative computation in which each state depends only on the previous one."""

    def __init__(self) -> None:
        self._folder: str | None = None

    def advance(self, rows: DataFrame) -> DataFrame:
        """Materialize the next state, then delete the previous checkpoint."""
        previous_folder, self._folder = self._folder, create_scratch_dir(
            rows.sparkSession
        )
        state = _write_and_reload(rows, f"{self._folder}/rows")
        if previous_folder:
            fs, hadoop_path = _resolve(rows.sparkSession, previous_folder)
            fs.delete(hadoop_path, True)
        return state
