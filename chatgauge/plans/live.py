"""Queries that replay recorded data through a streaming job and return its stored output."""

import sys
from collections.abc import Iterator
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatgauge.folders import create_scratch_dir
from chatgauge.functions.metrics import WINDOW_S
from chatgauge.functions.time import EPOCH, MINUTE_S, timestamp_literal, plus_seconds
from chatgauge.operators.envelope import exclude_error_channel
from chatgauge.operators.history import with_window_end
from chatgauge.operators.status import SLIDE_S
from chatgauge.sources.replay import ReplayBatch, replay, zip_replays
from chatgauge.sources.tables import read_table
from chatgauge.sources.topics import ParquetTopic
from chatgauge.stores.selection import Selection
from chatgauge.stores.service import ServiceTables
from chatgauge.streaming import sinks
from chatgauge.streaming.alerts import SpikeAlerts
from chatgauge.streaming.clicks import ClickChartPublisher
from chatgauge.streaming.clock import EventClock
from chatgauge.streaming.consumer import BY_ARRIVAL, ON_TIME_ONLY, LiveConsumer
from chatgauge.streaming.dashboard import DashboardFeed
from chatgauge.streaming.monitors import MONITORS, Monitor
from chatgauge.streaming.resends import start_resend_filter
from chatgauge.streaming.runner import await_all
from chatgauge.streaming.service import LiveService


def _replay_until(
    messages: DataFrame, clock: EventClock, end: datetime, deliveries: int
) -> Iterator[ReplayBatch]:
    """Replay messages in arrival order, advancing the clock to `end` with the last batch."""
    for batch in replay(messages, "arrival_ts", deliveries):
        if batch.is_last:
            clock.advance_to(end)
        yield batch


def _replay_through_monitor(
    spark: SparkSession, data_dir: str, monitor: Monitor, deliveries: int
) -> DataFrame:
    """Replay messages through a monitor and return the rows finalized by the end of the input.

    Watermarks have millisecond precision, but session ends have microsecond precision. For sessions
    the clock therefore advances just past the end, and any that this closes early are filtered out.
    """
    messages = read_table(spark, data_dir, "chat_messages").select(*monitor.columns)
    scratch_dir = create_scratch_dir(spark)
    clock = EventClock(spark, scratch_dir)
    end = clock.end_of(monitor.keeps(messages))
    watermark_margin = timedelta(milliseconds=2 * monitor.margin_ms)
    for batch in _replay_until(messages, clock, end + watermark_margin, deliveries):
        await_all(monitor.start(batch.stream, clock, scratch_dir))
    finalized_rows = monitor.read(spark, scratch_dir)
    if monitor.gap_s is None:
        return finalized_rows
    closes_at = plus_seconds("last_ts", monitor.gap_s + clock.allowed_delay_s)
    return finalized_rows.where(closes_at < timestamp_literal(end))


def _replay_topic(
    spark: SparkSession, data_dir: str, deliveries: int
) -> Iterator[ReplayBatch]:
    return replay(read_table(spark, data_dir, "chat_topic"), "arrival_ts", deliveries)


def _last_arrival(batch: ReplayBatch) -> datetime:
    micros = batch.rows.select(F.unix_micros(F.max("arrival_ts"))).first()[0]
    return EPOCH + timedelta(microseconds=micros or 0)


def history_sink_stream(
    spark: SparkSession, data_dir: str, deliveries: int = 2
) -> DataFrame:
    """Upsert a stream of status writes into the history and return the result.

    The highest `write_seq` wins for each key, so redelivery is idempotent. A micro-batch updates
    only the dates that it has writes for.
    """
    tables = ServiceTables(spark, create_scratch_dir(spark))
    for batch in replay(
        read_table(spark, data_dir, "status_history"), "write_seq", deliveries
    ):
        await_all(sinks.start_history_sink(batch.stream, tables))
    return tables.history.read()


def scores_sink_stream(
    spark: SparkSession, data_dir: str, deliveries: int = 2
) -> DataFrame:
    """Return each channel's four scores after applying a stream of status writes.

    Rewriting a channel's latest window updates its scores; a late write to an older window does
    not.
    """
    tables = ServiceTables(spark, create_scratch_dir(spark))
    for batch in replay(
        read_table(spark, data_dir, "status_history"), "write_seq", deliveries
    ):
        await_all(sinks.start_scores_sink(batch.stream, tables))
    return tables.scores.read()


def topic_to_history_stream(
    spark: SparkSession,
    data_dir: str,
    size_s: int = WINDOW_S,
    slide_s: int = SLIDE_S,
    deliveries: int = 2,
) -> DataFrame:
    """Return the history written by the streaming consumer when windowing by arrival time.

    Event time is ignored, so no record is late and a window closes as soon as a record arrives
    after its end. Open windows survive a restart.
    """
    tables = ServiceTables(spark, create_scratch_dir(spark), size_s, slide_s)
    for batch in _replay_topic(spark, data_dir, deliveries):
        LiveConsumer(tables, BY_ARRIVAL, now=None).run(batch.stream)
    return tables.history.read().drop("write_seq")


def live_boards(spark: SparkSession, data_dir: str, deliveries: int = 2) -> DataFrame:
    """Replay the topic through the streaming consumer and return the four leaderboards.

    Records are windowed by event time. Those arriving more than ten seconds late go to a separate
    table instead. Each closed window updates the history and scores, which remain readable
    throughout.
    """
    tables = ServiceTables(spark, create_scratch_dir(spark))
    for batch in _replay_topic(spark, data_dir, deliveries):
        LiveConsumer(tables, ON_TIME_ONLY, now=None).run(batch.stream)
    return tables.scores.boards().drop("window_end")


def live_documents(
    spark: SparkSession, data_dir: str, deliveries: int = 2
) -> DataFrame:
    """Return the leaderboard and channel-day JSON documents written by the streaming consumer.

    Records are windowed by arrival time. The consumer's clock advances past the last record, so
    the final windows are flushed to the documents even though the topic is idle.
    """
    tables, current_time = ServiceTables(spark, create_scratch_dir(spark)), EPOCH
    consumer = LiveConsumer(
        tables, BY_ARRIVAL, now=lambda: current_time, documents=True
    )
    for batch in _replay_topic(spark, data_dir, deliveries):
        idle_time = timedelta(seconds=tables.windows.size_s * batch.is_last)
        current_time = _last_arrival(batch) + idle_time
        consumer.run(batch.stream)
    return tables.documents.read()


def live_service(
    spark: SparkSession,
    data_dir: str,
    size_s: int = MINUTE_S,
    slide_s: int = 20,
    followed: int | None = None,
    deliveries: int = 2,
) -> DataFrame:
    """Stream directory pages and chat lines through the full service and return the history.

    A line counts toward its event-time windows however late it arrives, updating any already
    stored. `is_scored` flags the window that a channel's stored scores come from.
    """
    tables = ServiceTables(spark, create_scratch_dir(spark), size_s, slide_s)
    for lines, pages in zip_replays(
        replay(read_table(spark, data_dir, "chat_lines"), "seq", deliveries),
        replay(read_table(spark, data_dir, "directory_pages"), "poll_ts", deliveries),
    ):
        is_last_batch = lines.is_last and pages.is_last
        LiveService(tables, followed).catch_up(
            lines.stream, pages.stream, finish=is_last_batch
        )
    history = tables.history.read().drop("write_seq")
    scored_windows = tables.scores.read().select(
        "channel", "window_end", F.lit(True).alias("is_scored")
    )
    joined = with_window_end(history).join(
        scored_windows, ["channel", "window_end"], "left"
    )
    return joined.select(
        *history.columns, F.col("is_scored").isNotNull().alias("is_scored")
    )


def chart_selection_stream(
    spark: SparkSession, data_dir: str, deliveries: int = 2
) -> DataFrame:
    """Return the chart shown on the dashboard after each user click.

    Clicking a leaderboard selects its metric and clicking a channel selects that channel. The
    selection survives a restart. The chart shows the channel's last ten minutes of data for that
    day, as of the click.
    """
    tables = ServiceTables(spark, create_scratch_dir(spark))
    tables.history.apply_writes(read_table(spark, data_dir, "status_history"))
    for batch in replay(read_table(spark, data_dir, "read_requests"), "ts", deliveries):
        await_all(ClickChartPublisher(tables).start(batch.stream))
    return ClickChartPublisher(tables).read()


def live_board_refresh(
    spark: SparkSession,
    data_dir: str,
    channel: str | None = None,
    metric: str = "activity",
    deliveries: int = 3,
) -> DataFrame:
    """Return each five-second dashboard refresh during a replay, with its staleness.

    The current time is the latest arrival time replayed so far. The number of refreshes depends
    on the machine; the last one always shows the final leaderboards.
    """
    tables, current_time = ServiceTables(spark, create_scratch_dir(spark)), EPOCH
    tables.selection.write(Selection(channel, metric))
    feed = DashboardFeed(tables, now=lambda: current_time, kept=sys.maxsize)
    with feed.refreshing():
        for batch in _replay_topic(spark, data_dir, deliveries):
            current_time = _last_arrival(batch)
            LiveConsumer(tables, ON_TIME_ONLY, now=None).run(batch.stream)
    return feed.recent_refreshes()


def topic_resend_filter(
    spark: SparkSession, data_dir: str, deliveries: int = 2
) -> DataFrame:
    """Deduplicate the source topic into a second topic and return its records.

    A record is a duplicate if the same payload arrived in the preceding ten minutes. Payloads are
    compared without parsing, and null payloads are never treated as duplicates.
    """
    topic = ParquetTopic(spark, create_scratch_dir(spark))
    checkpoint = create_scratch_dir(spark)
    for batch in _replay_topic(spark, data_dir, deliveries):
        await_all(start_resend_filter(batch.stream, topic, checkpoint))
    return topic.read()


def channel_status_stream(
    spark: SparkSession, data_dir: str, deliveries: int = 2
) -> DataFrame:
    """Return each channel's status per closed event-time window, excluding late messages.

    The allowed lateness is ten seconds. After that, a window is written once and its state is
    evicted.
    """
    return _replay_through_monitor(spark, data_dir, MONITORS["status"], deliveries)


def live_chatters_stream(
    spark: SparkSession, data_dir: str, deliveries: int = 2
) -> DataFrame:
    """Estimate distinct chatters per channel over ten-minute windows that slide every minute.

    Unlike the message count, this metric cannot be inflated by a single user flooding the chat.
    """
    return _replay_through_monitor(spark, data_dir, MONITORS["chatters"], deliveries)


def channel_silence_stream(
    spark: SparkSession, data_dir: str, deliveries: int = 2
) -> DataFrame:
    """Return the timestamps after which a channel had no messages for one minute.

    An inactive channel keeps its leaderboard position, so inactivity is reported without waiting
    for its next message.
    """
    return _replay_through_monitor(spark, data_dir, MONITORS["silences"], deliveries)


def chatter_sessions_stream(
    spark: SparkSession, data_dir: str, deliveries: int = 2
) -> DataFrame:
    """Return the completed chat sessions per user and channel.

    An inactivity gap of more than five minutes ends a session. Session durations show how well a
    channel retains its chatters.
    """
    return _replay_through_monitor(spark, data_dir, MONITORS["sessions"], deliveries)


def spike_alerts_stream(
    spark: SparkSession, data_dir: str, deliveries: int = 2
) -> DataFrame:
    """Return alerts for message rate spikes, throttled to one per channel per minute.

    A spike is a ten-second window with at least ten messages and at least four times the rate of
    the preceding minute. A chat that is just starting does not trigger an alert.
    """
    messages = read_table(spark, data_dir, "chat_messages").select(
        "ts", "arrival_ts", "channel"
    )
    scratch_dir = create_scratch_dir(spark)
    clock = EventClock(spark, scratch_dir)
    alerts = SpikeAlerts(spark, scratch_dir)
    end = clock.end_of(exclude_error_channel(messages))
    for batch in _replay_until(messages, clock, end, deliveries):
        alerts.run(batch.stream, clock)
    return alerts.read()
