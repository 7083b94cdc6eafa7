"""Storage layouts for mutable Parquet tables and high-water marks.

Files are never overwritten. Spark writes to a staging directory that is then renamed into place, so
an interrupted job leaves the table readable and can safely be rerun. Like Structured Streaming
checkpoints, this requires a file system with atomic renames.
"""

from collections.abc import Callable, Iterable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from chatgauge import folders

# Marks a compacted part, which supersedes all parts up to its part number.
COMPACTED_SUFFIX = "-whole"


def part_number(part: str) -> int:
    """Parse the part number from a part name."""
    return int(part.removesuffix(COMPACTED_SUFFIX))


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame the optimizer knows is empty, so joins against it are optimized away."""
    return spark.read.schema(schema).parquet().limit(0)


class HighWaterMark:
    """A monotonically increasing value, stored as a directory name so access needs no Spark job."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._folder = path
        self._written = folders.RollingFolderPublisher(spark, 2)

    def value(self) -> int | None:
        """Return the high-water mark, or None if it has never been set."""
        marks = folders.list_partition_values(self._spark, self._folder, "mark")
        return max(map(int, marks), default=None)

    def raise_to(self, value: int) -> None:
        """Advance the high-water mark to `value` unless it is already at least that high."""
        current = self.value()
        if current is None or value > current:
            self._written.add(
                f"{self._folder}/mark={value}", partial(folders.ensure, self._spark)
            )


class SnapshotTable:
    """A table stored as full snapshots in `version=N` directories; the highest version is current.

    A streaming job writes a version every few seconds, so it retains only the last `kept` versions
    it wrote, which gives readers time to finish. Versions from earlier runs are never deleted.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, kept: int = 100
    ) -> None:
        self._spark = spark
        self._folder = path
        self._schema = schema
        self._written = folders.RollingFolderPublisher(spark, kept)

    def version(self, before: int | None = None) -> int | None:
        """Return the latest version (below `before`, if given), or None if there is none."""
        versions = map(
            int, folders.list_partition_values(self._spark, self._folder, "version")
        )
        return max((v for v in versions if before is None or v < before), default=None)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the snapshot at `version(before)`. It stays readable when a newer one is written."""
        version = self.version(before)
        if version is None:
            return create_empty_df(self._spark, self._schema)
        return self._spark.read.schema(self._schema).parquet(
            f"{self._folder}/version={version}"
        )

    def read_all(self) -> DataFrame:
        """Read the rows of all retained versions."""
        versions = folders.list_partition_values(self._spark, self._folder, "version")
        paths = (f"{self._folder}/version={version}" for version in versions)
        return self._spark.read.schema(self._schema).parquet(*paths)

    def write(self, df: DataFrame, version: int | None = None) -> DataFrame:
        """Write `df` as `version` (default: the next version) and return the stored snapshot.

        The write is skipped if the version exists, so retrying an explicit version is idempotent.
        """
        if version is None:
            latest_version = self.version()
            version = 0 if latest_version is None else latest_version + 1
        target_path = f"{self._folder}/version={version}"
        if not folders.exists(self._spark, target_path):
            self._written.add(target_path, df.write.parquet)
        return self.read(before=version + 1)


class PartitionedTable:
    """A table appended to in `<column>=V/part=P` directories. Writes touch only their partitions.

    With `retires` enabled, an instance tracks the parts it writes, as it may delete only those.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_col: str,
        retires: bool = False,
    ) -> None:
        self._spark = spark
        self._folder = path
        self._schema = schema
        self._column = partition_col
        self._own = folders.FolderPublisher(spark)
        self._publish = self._own.publish if retires else partial(folders.move, spark)

    def values(self, candidates: Iterable[str] | None = None) -> list[str]:
        """List the partition values that have data, optionally restricted to `candidates`."""
        existing_values = folders.list_partition_values(
            self._spark, self._folder, self._column
        )
        return (
            existing_values
            if candidates is None
            else sorted(set(existing_values).intersection(candidates))
        )

    def parts(self, partition_value: str) -> list[str]:
        """List the part names in a partition."""
        return folders.list_partition_values(
            self._spark, self._path(partition_value), "part"
        )

    def current_parts(
        self, partition_values: Iterable[object]
    ) -> list[tuple[str, str]]:
        """List the (value, part) pairs not superseded by compaction. Parts must be numbered."""
        active_parts = []
        for value in map(str, partition_values):
            parts = sorted(self.parts(value), key=part_number)
            start = max(
                (i for i, part in enumerate(parts) if part.endswith(COMPACTED_SUFFIX)),
                default=0,
            )
            active_parts.extend((value, part) for part in parts[start:])
        return active_parts

    def scattered(
        self, partition_values: Iterable[str], min_parts: int = 2
    ) -> list[str]:
        """Filter `partition_values` to partitions with at least `min_parts` current parts."""
        return [
            value
            for value in partition_values
            if len(self.current_parts([value])) >= min_parts
        ]

    def read(self, partition_values: Iterable[object] | None = None) -> DataFrame:
        """Read the given partitions (default: all) without listing any others."""
        paths = map(
            self._path, self.values() if partition_values is None else partition_values
        )
        return self._load([path for path in paths if folders.exists(self._spark, path)])

    def read_parts(self, parts: Iterable[tuple[str, str]]) -> DataFrame:
        """Read the parts identified by the given (value, part) pairs."""
        return self._load([f"{self._path(value)}/part={part}" for value, part in parts])

    def append(self, df: DataFrame, get_part_name: Callable[[str], str]) -> list[str]:
        """Append one part for each partition value in `df` and return those values.

        `get_part_name` maps a partition value to its new part name. Existing parts are skipped.
        """
        with folders.staging(self._spark, self._folder) as staging_path:
            folders.partitioned_writer(df, self._column).parquet(staging_path)
            affected_values = folders.list_partition_values(
                self._spark, staging_path, self._column
            )
            for value in affected_values:
                target_path = f"{self._path(value)}/part={get_part_name(value)}"
                if not folders.exists(self._spark, target_path):
                    self._publish(f"{staging_path}/{self._column}={value}", target_path)
        return affected_values

    def retire(self, parts: Iterable[tuple[str, str]]) -> None:
        """Delete the given (value, part) pairs, skipping any not written by this instance."""
        for value, part in parts:
            self._own.remove(f"{self._path(value)}/part={part}")

    def _path(self, partition_value: object) -> str:
        return f"{self._folder}/{self._column}={partition_value}"

    def _load(self, paths: Sequence[str]) -> DataFrame:
        empty_df = create_empty_df(self._spark, self._schema)
        if not paths:
            return empty_df
        reader = self._spark.read.schema(self._schema).option("basePath", self._folder)
        return reader.parquet(*paths).select(*empty_df.columns)
