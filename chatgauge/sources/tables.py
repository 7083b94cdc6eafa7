"""Batch and streaming readers for Parquet and text inputs."""

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from chatgauge import folders
from chatgauge.schemas import TABLE_SCHEMAS

_RAW_JSON_TABLES = ("directory_pages", "chat_topic")
_ROW_GROUP_BYTES = 128 * 2**20
_TRIGGER_BYTES_PER_CORE = 32 * 2**20


def read_parquet(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read a Parquet file or directory using the named table's schema.

    Raw JSON compresses well and is slow to parse, so it is repartitioned across all cores when it
    may have fewer row groups than there are cores. Larger inputs skip this shuffle.
    """
    df = spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(path)
    num_cores = spark.sparkContext.defaultParallelism
    needs_repartition = (
        table_name in _RAW_JSON_TABLES
        and folders.exists(spark, path)
        and folders.size(spark, path) < num_cores * _ROW_GROUP_BYTES
        and len(df.inputFiles()) < num_cores
    )
    return df.repartition(num_cores) if needs_repartition else df


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read `<data_dir>/<table_name>.parquet`."""
    return read_parquet(spark, f"{data_dir}/{table_name}.parquet", table_name)


def get_max_bytes_per_trigger(spark: SparkSession) -> int:
    """Return the micro-batch size limit in bytes, sized for roughly one task per core."""
    return spark.sparkContext.defaultParallelism * _TRIGGER_BYTES_PER_CORE


def create_stream_reader(
    spark: SparkSession, max_bytes: int | None = None
) -> DataStreamReader:
    """Create an oldest-first file stream reader, capped at about `max_bytes` per trigger if set."""
    reader = spark.readStream
    return (
        reader if max_bytes is None else reader.option("maxBytesPerTrigger", max_bytes)
    )


def stream_folder(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    max_bytes: int | None = None,
) -> DataFrame:
    """Stream Parquet files from `path` and its subdirectories."""
    reader = (
        create_stream_reader(spark, max_bytes)
        .schema(schema)
        .option("recursiveFileLookup", True)
    )
    return reader.parquet(folders.ensure(spark, path))


def read_text_records(
    reader: DataFrameReader | DataStreamReader, path: str
) -> DataFrame:
    """Read the lines of all text files under `path` as (`seq`, `arrival_ts`, `payload`) records.

    Lines have no sequence number or timestamp, so `arrival_ts` is the file modification time. The
    upper 32 bits of `seq` hash the line, giving a deterministic tiebreaker across runs. The lower
    32 bits also hash the file path, so the same text resent in a later file is a distinct record.
    """
    line_and_path_hash = F.xxhash64("value", "_metadata.file_path").bitwiseAND(
        2**32 - 1
    )
    return reader.text(path, recursiveFileLookup=True).select(
        (F.shiftleft(F.xxhash64("value"), 32) + line_and_path_hash).alias("seq"),
        F.col("_metadata.file_modification_time").alias("arrival_ts"),
        F.col("value").alias("payload"),
    )
