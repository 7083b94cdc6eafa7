"""Streaming alerts for spikes in a channel's message rate.

The job is split into two queries because Spark does not support custom state after an aggregation.
The first counts messages and filters to the few slots with spikes; only those reach the stateful
Python operator in the second.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from chatgauge.functions.time import MINUTE_S
from chatgauge.operators.envelope import exclude_error_channel
from chatgauge.operators.status import Windows
from chatgauge.streaming.clock import EventClock
from chatgauge.streaming.runner import (
    await_all,
    read_committed_rows,
    start_parquet_sink,
)

ALERTS_SCHEMA = (
    "channel STRING, slot_end TIMESTAMP, message_count BIGINT, baseline DOUBLE"
)

_METRIC_COLUMNS = ("message_count", "baseline")


@dataclass(frozen=True)
class AlertRule:
    """Spike thresholds: at least `min_messages` and `factor` times the preceding slots' mean."""

    slot_s: int = 10
    baseline_slots: int = 6
    min_messages: int = 10
    factor: int = 4
    cooldown_s: int = MINUTE_S


def detect_spikes(messages: DataFrame, rule: AlertRule = AlertRule()) -> DataFrame:
    """Return spike slots from messages watermarked on `ts`, ignoring slots with a zero baseline."""
    # Each window covers one slot plus its baseline slots.
    windows = Windows((rule.baseline_slots + 1) * rule.slot_s, rule.slot_s)
    count = F.col("message_count")
    baseline_total = F.col("total") - F.col("message_count")
    return (
        messages.groupBy("channel", windows.panes_over("ts"))
        .agg(F.count("*").alias("message_count"))
        .withColumn("end_s", F.unix_seconds("window.end"))
        .groupBy("channel", windows.over("window"))
        .agg(
            F.sum(count).alias("total"),
            F.max_by(count, "end_s").alias("message_count"),
            F.max("end_s").alias("last_end_s"),
        )
        .where(F.col("last_end_s") == F.unix_seconds("window.end"))
        .where((count >= rule.min_messages) & (baseline_total > 0))
        .where(count * rule.baseline_slots >= baseline_total * rule.factor)
        .select(
            "channel",
            F.col("window.end").alias("slot_end"),
            count,
            (baseline_total / rule.baseline_slots).alias("baseline"),
        )
    )


def apply_cooldown(spikes: DataFrame, cooldown_s: int) -> DataFrame:
    """Suppress spikes within `cooldown_s` of the channel's last alert. Expects time order."""

    def emit_alerts(_, pdfs, state):
        if state.hasTimedOut:
            state.remove()
            return
        pdfs = list(pdfs)
        last_alert_s = state.get[0] if state.exists else None
        alert_times_s = []
        for end_s in sorted(int(end_s) for pdf in pdfs for end_s in pdf["end_s"]):
            if last_alert_s is None or end_s - last_alert_s >= cooldown_s:
                alert_times_s.append(last_alert_s := end_s)
        state.update((last_alert_s,))
        cooldown_end_ms = (last_alert_s + cooldown_s) * 1_000
        state.setTimeoutTimestamp(
            max(cooldown_end_ms, state.getCurrentWatermarkMs() + 1)
        )
        for pdf in pdfs:
            yield pdf[pdf["end_s"].isin(alert_times_s)].drop(columns="slot_end")

    return (
        spikes.withWatermark("slot_end", f"{cooldown_s} seconds")
        .select(
            "channel",
            "slot_end",
            F.unix_seconds("slot_end").alias("end_s"),
            *_METRIC_COLUMNS,
        )
        .groupBy("channel")
        .applyInPandasWithState(
            emit_alerts,
            "channel STRING, end_s BIGINT, message_count BIGINT, baseline DOUBLE",
            "last_alert_s BIGINT",
            "append",
            GroupStateTimeout.EventTimeTimeout,
        )
        .select(
            "channel", F.timestamp_seconds("end_s").alias("slot_end"), *_METRIC_COLUMNS
        )
    )


@dataclass(frozen=True)
class SpikeAlerts:
    """Detector and notifier queries with output tables under `folder`. Start the detector first."""

    spark: SparkSession
    folder: str
    rule: AlertRule = AlertRule()

    def start_detector(
        self, messages: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        """Start writing the spikes detected in messages watermarked on `ts`."""
        return start_parquet_sink(
            detect_spikes(messages, self.rule), f"{self.folder}/eruptions", every
        )

    def start_notifier(self, every: str | None = None) -> StreamingQuery:
        """Start emitting alerts for the detected spikes."""
        spikes = self.spark.readStream.schema(ALERTS_SCHEMA).parquet(
            f"{self.folder}/eruptions/rows"
        )
        alerts = apply_cooldown(spikes, self.rule.cooldown_s)
        return start_parquet_sink(alerts, f"{self.folder}/alerts", every)

    def run(
        self, messages: DataFrame, clock: EventClock, every: str | None = None
    ) -> None:
        """Run both queries until they terminate. Messages must be in arrival order."""
        detector = self.start_detector(
            clock.watermarked(exclude_error_channel(messages)), every
        )
        if every is None:
            await_all(detector)
        clock.await_all(detector, self.start_notifier(every), every=every)

    def read(self) -> DataFrame:
        """Return the alerts committed so far."""
        return read_committed_rows(self.spark, f"{self.folder}/alerts", ALERTS_SCHEMA)
