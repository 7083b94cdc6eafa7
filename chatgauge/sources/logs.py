"""Read and write chat logs as JSON Lines files, one event per line."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatgauge.functions.jsontext import with_pushdown_barrier
from chatgauge.schemas import CHAT_LINES_SCHEMA
from chatgauge.sources.tables import create_stream_reader, read_text_records

# Spark's default format would truncate timestamps to milliseconds.
_WRITE_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}
_READ_OPTIONS = {"timeZone": "UTC", "columnNameOfCorruptRecord": "unparsed"}


def write_chat_logs(lines_df: DataFrame, log_dir: str) -> None:
    """Append chat lines to a log directory."""
    lines_df.write.mode("append").options(**_WRITE_OPTIONS).json(log_dir)


def _parse(records_df: DataFrame) -> DataFrame:
    parsed = F.from_json(
        "payload", f"{CHAT_LINES_SCHEMA}, unparsed STRING", _READ_OPTIONS
    )
    event = F.col("event")
    is_valid = (
        event["unparsed"].isNull() & event["seq"].isNotNull() & event["ts"].isNotNull()
    )
    return (
        records_df.where(F.trim("payload") != "")
        .select(
            with_pushdown_barrier(
                parsed.alias("event"), F.struct(*records_df.columns).alias("record")
            )
        )
        .select(
            F.when(is_valid, event.dropFields("unparsed")).alias("event"),
            F.when(~is_valid, F.col("record")).alias("damaged"),
        )
        .select("event.*", "damaged")
    )


def read_chat_logs(spark: SparkSession, log_dir: str) -> DataFrame:
    """Read all log files under `log_dir`.

    If a line is malformed or is missing `seq` or `ts`, every column is null except `damaged`,
    which holds the raw record for a rejects table.
    """
    return _parse(read_text_records(spark.read, log_dir))


def stream_chat_logs(
    spark: SparkSession, log_dir: str, max_bytes: int | None = None
) -> DataFrame:
    """Stream log files as they land under `log_dir`, with the same schema as `read_chat_logs`."""
    return _parse(read_text_records(create_stream_reader(spark, max_bytes), log_dir))


def get_corrupt_records(lines_df: DataFrame) -> DataFrame:
    """Return the raw records of log lines that failed parsing or validation."""
    return lines_df.where(F.col("damaged").isNotNull()).select("damaged.*")
