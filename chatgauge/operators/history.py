"""Channel status history, with last-write-wins semantics per window."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatgauge.functions.time import from_history_key, timestamp_literal, utc_date_key
from chatgauge.operators.envelope import exclude_error_channel
from chatgauge.operators.keyed import latest

# The highest-cardinality column goes first to make sort comparisons cheaper.
HISTORY_KEY = ("time_ms", "channel", "date_key")
POINT_COLUMNS = ("date_key", "time_ms", "message_count", "viewers", "token_count")


def deduplicate_writes(writes: DataFrame) -> DataFrame:
    """Keep the write with the highest `write_seq` for each channel and window."""
    return latest(writes, HISTORY_KEY, ["write_seq"])


def with_window_end(df: DataFrame) -> DataFrame:
    """Add the `window_end` timestamp derived from each row's history key."""
    return df.withColumn("window_end", from_history_key())


def resolve_history(writes: DataFrame) -> DataFrame:
    """Return the deduplicated history, with one row per channel and `window_end`."""
    return with_window_end(deduplicate_writes(writes))


def filter_as_of(df: DataFrame, as_of: datetime) -> DataFrame:
    """Keep history rows that end at or before `as_of`, pruning later date partitions."""
    return df.where(
        (F.col("date_key") <= utc_date_key(as_of))
        & (from_history_key() <= timestamp_literal(as_of))
    )


def since(df: DataFrame, start: datetime) -> DataFrame:
    """Keep history rows that end at or after `start`, pruning earlier date partitions."""
    return df.where(
        (F.col("date_key") >= utc_date_key(start))
        & (from_history_key() >= timestamp_literal(start))
    )


def filter_with_viewers(history: DataFrame) -> DataFrame:
    """Keep rows with viewers, so that engagement is finite, and exclude the error channel."""
    return exclude_error_channel(history).where(F.col("viewers") > 0)
