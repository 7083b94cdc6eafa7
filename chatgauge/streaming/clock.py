"""Event-time handling for streaming jobs: late-message filtering and watermark advancement."""

from contextlib import nullcontext
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chatgauge.functions.time import EPOCH, timestamp_literal, plus_seconds
from chatgauge.operators.envelope import ALLOWED_DELAY_S
from chatgauge.sources.tables import stream_folder
from chatgauge.streaming.runner import await_all, ticking

_INGESTION_GRACE_PERIOD = timedelta(seconds=30)


class EventClock:
    """Manages the watermark on `ts` for a stream ordered by `arrival_ts`.

    With a standard watermark, results depend on micro-batch boundaries: a late message is counted
    if its window is still open, and one sender whose clock runs ahead closes windows for everyone.
    This class evaluates lateness per row and caps each message's effect on the clock at its arrival
    time, so the watermark never passes an on-time message.

    A finished or idle stream cannot advance its own watermark. `advance_to` writes a heartbeat to
    advance it, and `await_all` calls that whenever a running query has found no new input.
    """

    def __init__(
        self, spark: SparkSession, folder: str, allowed_delay_s: int = ALLOWED_DELAY_S
    ) -> None:
        self._spark = spark
        self._ticks = f"{folder}/ticks"
        self.allowed_delay_s = allowed_delay_s

    def on_time(self, messages: DataFrame) -> DataFrame:
        """Return the messages that arrived no more than the allowed delay after being sent."""
        return messages.where(
            F.col("arrival_ts") <= plus_seconds("ts", self.allowed_delay_s)
        )

    def watermarked(self, messages: DataFrame, margin_ms: int = 0) -> DataFrame:
        """Return on-time messages, watermarked on `ts` with the allowed delay plus `margin_ms`."""
        clock = F.col("clock")
        # Only heartbeat rows have `ts` earlier than `clock`, so they can be filtered out below.
        heartbeats = stream_folder(self._spark, self._ticks, "clock TIMESTAMP")
        events = (
            self.on_time(messages)
            .withColumn("clock", F.least("ts", "arrival_ts"))
            .unionByName(
                heartbeats.withColumn("ts", plus_seconds(clock, -1)),
                allowMissingColumns=True,
            )
            .withWatermark(
                "clock", f"{self.allowed_delay_s * 1_000 + margin_ms} milliseconds"
            )
        )
        # Spark identifies the event-time column by its metadata, so copy that metadata to `ts`.
        watermark_metadata = events.schema["clock"].metadata
        return (
            events.where(F.col("ts") >= clock)
            .drop("clock")
            .withMetadata("ts", watermark_metadata)
        )

    def advance_to(self, timestamp: datetime) -> None:
        """Write a heartbeat marking all records that arrived before `timestamp` as delivered."""
        heartbeat = self._spark.range(1, numPartitions=1).select(
            timestamp_literal(timestamp).alias("clock")
        )
        heartbeat.write.mode("append").parquet(self._ticks)

    def await_all(
        self,
        source_query: StreamingQuery,
        *other_queries: StreamingQuery,
        every: str | None = None,
    ) -> None:
        """Await the queries, advancing the clock at each interval if `source_query` is idle.

        An empty trigger means all data available at that time has been read. The clock trails the
        trigger by a grace period to allow for records that were timestamped but not yet written.
        """

        def advance_if_idle() -> None:
            progress = source_query.lastProgress
            if progress and all(
                source.startOffset == source.endOffset for source in progress.sources
            ):
                self.advance_to(
                    datetime.fromisoformat(progress.timestamp) - _INGESTION_GRACE_PERIOD
                )

        with (
            ticking(self._spark, advance_if_idle, every) if every else nullcontext()
        ) as timer:
            await_all(source_query, *other_queries, beside=[timer] if timer else [])

    def end_of(self, capture: DataFrame) -> datetime:
        """Return the latest on-time `ts` in a stored capture, or the epoch if there is none."""
        max_ts_micros = (
            self.on_time(capture).select(F.unix_micros(F.max("ts"))).first()[0]
        )
        return EPOCH + timedelta(microseconds=max_ts_micros or 0)
