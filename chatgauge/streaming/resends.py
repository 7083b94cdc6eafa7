"""Streaming deduplication of records resent by a producer."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chatgauge.functions.time import MICROS_PER_SECOND, MINUTE_S
from chatgauge.operators.status import Windows
from chatgauge.sources.topics import Topic
from chatgauge.streaming.runner import start_foreach_batch

DEDUP_WINDOW_S = 10 * MINUTE_S


def deduplicate_payloads(
    records: DataFrame, within_s: int = DEDUP_WINDOW_S
) -> DataFrame:
    """Drop records whose payload was seen in the previous `within_s` seconds. Requires update mode.

    Records must be in arrival order. Spark's built-in deduplication is unsuitable because each
    duplicate must extend its payload's state TTL, and the earliest record must be the one kept.

    Time is bucketed into slots of `within_s`. Only a payload's first record in a slot can be new,
    depending on its last record in the previous slot. A window spanning both slots tracks this in
    constant-size state, and the record is emitted in the same micro-batch in which it arrives.
    """
    arrival = F.col("arrival_micros")
    in_current_slot = (
        arrival >= F.unix_micros("window.start") + within_s * MICROS_PER_SECOND
    )
    first_arrival = F.col("first.arrival_micros")
    is_duplicate = F.coalesce(
        first_arrival - F.col("last_before") <= within_s * MICROS_PER_SECOND,
        F.lit(False),
    )
    return (
        records.withWatermark("arrival_ts", f"{within_s} seconds")
        .select(
            "seq",
            "payload",
            F.when(F.col("payload").isNull(), F.col("seq")).alias("unlike_any_other"),
            Windows(2 * within_s, within_s).over("arrival_ts"),
            F.unix_micros("arrival_ts").alias("arrival_micros"),
            F.current_timestamp().alias("batch_ts"),
        )
        .groupBy(
            F.xxhash64("payload").alias("sort_key"),
            "payload",
            "unlike_any_other",
            "window",
        )
        .agg(
            F.min(F.when(in_current_slot, F.struct(arrival, "seq", "batch_ts"))).alias(
                "first"
            ),
            F.max(F.when(~in_current_slot, arrival)).alias("last_before"),
            F.max("batch_ts").alias("updated_by"),
        )
        .where((F.col("first.batch_ts") == F.col("updated_by")) & ~is_duplicate)
        .select(
            "first.seq",
            F.timestamp_micros(first_arrival).alias("arrival_ts"),
            "payload",
        )
    )


def start_resend_filter(
    records: DataFrame,
    destination: Topic,
    checkpoint: str,
    within_s: int = DEDUP_WINDOW_S,
    every: str | None = None,
) -> StreamingQuery:
    """Deduplicate a stream of topic records and publish the result to `destination`."""
    return start_foreach_batch(
        deduplicate_payloads(records, within_s),
        lambda batch_df, batch_id: destination.publish(batch_df, str(batch_id)),
        checkpoint,
        every,
        mode="update",
    )
