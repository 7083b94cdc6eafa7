"""Service operations. Every public function in this module is exposed as a CLI command.

A `topic` is a folder of records, `jsonl:<folder>` or `kafka://<servers>/<name>`. A `store` is the
folder that holds a deployment's tables and checkpoints. Streaming commands run until stopped if
given a trigger interval such as `every="5 seconds"`; otherwise they process the backlog and exit.

The first command that writes to a store can configure its windows with `size_s` and `slide_s`.
Setting `followed` to N tracks only the channels in the top N positions of the directory.
"""

from contextlib import nullcontext
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from chatgauge.functions.metrics import metric_value
from chatgauge.functions.time import timestamp_literal
from chatgauge.jobs import consumer, exports, producer
from chatgauge.jobs.repair import repair_history
from chatgauge.jobs.service import run_service
from chatgauge.operators.boards import BOARD_SIZE, Boards
from chatgauge.operators.directory import read_directory
from chatgauge.operators.envelope import get_accepted_messages, decode
from chatgauge.operators.roster import SWEEP_EVERY
from chatgauge.operators.series import CHART_RANGES, expand_trailing_ranges
from chatgauge.schemas import (
    CHAT_LINES_SCHEMA,
    DIRECTORY_PAGES_SCHEMA,
    READ_REQUESTS_SCHEMA,
)
from chatgauge.sources.logs import stream_chat_logs
from chatgauge.sources.tables import (
    read_parquet,
    stream_folder,
    get_max_bytes_per_trigger,
)
from chatgauge.sources.topics import open_topic
from chatgauge.stores.selection import Selection
from chatgauge.stores.service import ServiceTables
from chatgauge.streaming.alerts import SpikeAlerts
from chatgauge.streaming.clicks import ClickChartPublisher
from chatgauge.streaming.clock import EventClock
from chatgauge.streaming.consumer import LiveConsumer, WindowTiming
from chatgauge.streaming.dashboard import DashboardFeed
from chatgauge.streaming.monitors import MONITORS
from chatgauge.streaming.producer import PUBLISHING_DELAY_S, LiveProducer
from chatgauge.streaming.resends import start_resend_filter
from chatgauge.streaming.roster import LiveRoster
from chatgauge.streaming.runner import await_all
from chatgauge.streaming.service import LiveService


def _read_chat_stream(spark: SparkSession, lines: str, json_lines: bool) -> DataFrame:
    if json_lines:
        return stream_chat_logs(spark, lines, get_max_bytes_per_trigger(spark))
    return stream_folder(
        spark, lines, CHAT_LINES_SCHEMA, get_max_bytes_per_trigger(spark)
    )


def _read_ordered_topic_stream(
    spark: SparkSession, topic: str, in_portions: bool
) -> DataFrame:
    """Stream a topic for a watermarked job, which drops records if micro-batches are out of order.

    Order is preserved if the topic was published live, but not if a batch job wrote it in parallel.
    """
    return open_topic(spark, topic).stream(
        get_max_bytes_per_trigger(spark) if in_portions else None
    )


def run(
    spark: SparkSession,
    pages: str,
    lines: str,
    store: str,
    as_of: datetime | None = None,
    size_s: int | None = None,
    slide_s: int | None = None,
    followed: int | None = None,
) -> DataFrame:
    """Run the full batch pipeline, from directory pages and chat lines to the four leaderboards."""
    return run_service(spark, pages, lines, store, as_of, size_s, slide_s, followed)


def land(spark: SparkSession, logs: str, table: str) -> None:
    """Ingest JSON Lines chat logs into a date-partitioned table, deduplicating events."""
    producer.ingest_logs(spark, logs, table)


def produce(
    spark: SparkSession,
    pages: str,
    lines: str,
    topic: str,
    batch: str,
    sweep_every: int = SWEEP_EVERY,
    followed: int | None = None,
) -> None:
    """Enrich stored chat lines and publish them to a topic as the named batch."""
    directory = read_directory(read_parquet(spark, pages, "directory_pages"), followed)
    lines_df = read_parquet(spark, lines, "chat_lines")
    producer.publish_lines(
        lines_df, directory, open_topic(spark, topic), batch, sweep_every
    )


def consume(
    spark: SparkSession,
    topic: str,
    store: str,
    as_of: datetime | None = None,
    size_s: int | None = None,
    slide_s: int | None = None,
) -> DataFrame:
    """Replay an entire topic into the history and scores tables, and return the leaderboards."""
    tables = ServiceTables(spark, store, size_s, slide_s)
    return consumer.consume(open_topic(spark, topic).read(), tables, as_of)


def repair(spark: SparkSession, topic: str, store: str) -> DataFrame:
    """Reassign error-channel records to their original channels and return the repaired windows."""
    history = repair_history(
        open_topic(spark, topic).read(), ServiceTables(spark, store)
    )
    return history.where("repaired > 0").drop("write_seq")


def backfill(
    spark: SparkSession,
    messages: str,
    store: str,
    first_end: datetime | None = None,
    last_end: datetime | None = None,
) -> DataFrame:
    """Backfill the history from archived messages and return window counts by date and outcome.

    Recomputes all windows unless given a time range, such as one reported by `history_outages`.
    """
    archive = read_parquet(spark, messages, "chat_messages")
    tables = ServiceTables(spark, store)
    merged = consumer.backfill_history(
        archive, tables, first_end=first_end, last_end=last_end
    )
    recomputed = merged.where("outcome != 'kept'")
    return (
        recomputed.groupBy("date_key", "outcome").count().orderBy("date_key", "outcome")
    )


def follow_directory(
    spark: SparkSession,
    pages: str,
    store: str,
    sweep_every: int = SWEEP_EVERY,
    every: str | None = None,
) -> DataFrame:
    """Update the roster as new directory pages arrive."""
    roster = LiveRoster(spark, f"{store}/live_roster", sweep_every)
    await_all(roster.start(stream_folder(spark, pages, DIRECTORY_PAGES_SCHEMA), every))
    return roster.read()


def produce_live(
    spark: SparkSession,
    pages: str,
    lines: str,
    topic: str,
    store: str,
    json_lines: bool = False,
    eager: bool = False,
    finish: bool = False,
    followed: int | None = None,
    every: str | None = None,
) -> None:
    """Enrich and publish chat lines as new lines and directory pages arrive.

    Lines are read as Parquet unless `json_lines` is set. They are buffered until the next poll for
    exact viewer counts, unless `eager` is set. Set `finish` to mark both inputs as complete.
    """
    folder = f"{store}/live_producer"
    destination = open_topic(spark, topic)
    live_producer = LiveProducer(
        spark, folder, destination, eager=eager, followed=followed
    )
    chat_stream = _read_chat_stream(spark, lines, json_lines)
    await_all(
        live_producer.start(
            chat_stream, stream_folder(spark, pages, DIRECTORY_PAGES_SCHEMA), every
        )
    )
    if finish:
        live_producer.finish()


def filter_resends(
    spark: SparkSession,
    topic: str,
    clean_topic: str,
    store: str,
    in_portions: bool = False,
    every: str | None = None,
) -> None:
    """Stream one topic into another, deduplicating resent records.

    If the topic was published live, `in_portions` can split its backlog into micro-batches.
    """
    records = _read_ordered_topic_stream(spark, topic, in_portions)
    destination = open_topic(spark, clean_topic)
    checkpoint = f"{store}/checkpoints/resends"
    await_all(start_resend_filter(records, destination, checkpoint, every=every))


def consume_live(
    spark: SparkSession,
    topic: str,
    store: str,
    size_s: int | None = None,
    slide_s: int | None = None,
    allowed_delay_s: int = PUBLISHING_DELAY_S,
    by_arrival: bool = False,
    drop_late: bool = False,
    dashboard: bool = False,
    every: str | None = None,
) -> None:
    """Stream a topic into the history and leaderboards.

    A window is written `allowed_delay_s` after it ends. Late records update the window, or go to
    the late messages table if `drop_late` is set. With `by_arrival`, windows use arrival time and
    are written immediately. With `dashboard`, the JSON documents are kept up to date, and the
    leaderboards and selected series are published every five seconds.
    """
    tables = ServiceTables(spark, store, size_s, slide_s)
    timing = WindowTiming(0 if by_arrival else allowed_delay_s, by_arrival, drop_late)
    records = open_topic(spark, topic).stream(get_max_bytes_per_trigger(spark))
    live_consumer = LiveConsumer(tables, timing, documents=dashboard)
    with DashboardFeed(tables).refreshing() if dashboard else nullcontext() as timer:
        live_consumer.run(records, every, beside=[timer] if timer else [])


def run_live(
    spark: SparkSession,
    pages: str,
    lines: str,
    store: str,
    size_s: int | None = None,
    slide_s: int | None = None,
    followed: int | None = None,
    json_lines: bool = False,
    eager: bool = False,
    documents: bool = False,
    finish: bool = False,
    every: str | None = None,
) -> None:
    """Run the streaming producer and consumer together, optionally updating JSON `documents`."""
    service = LiveService(
        ServiceTables(spark, store, size_s, slide_s), followed, eager, documents
    )
    streams = _read_chat_stream(spark, lines, json_lines), stream_folder(
        spark, pages, DIRECTORY_PAGES_SCHEMA
    )
    if every:
        service.run(*streams, every)
    else:
        service.catch_up(*streams, finish)


def select_chart(
    spark: SparkSession,
    store: str,
    channel: str | None = None,
    metric: str = "activity",
) -> None:
    """Select the series shown by a running dashboard. Defaults to the top-ranked channel."""
    ServiceTables(spark, store).selection.write(Selection(channel, metric))


def follow_clicks(
    spark: SparkSession, requests: str, store: str, every: str | None = None
) -> DataFrame:
    """Publish a chart for each dashboard read request as it arrives."""
    publisher = ClickChartPublisher(ServiceTables(spark, store))
    await_all(
        publisher.start(stream_folder(spark, requests, READ_REQUESTS_SCHEMA), every)
    )
    return publisher.read()


def monitor_live(
    spark: SparkSession,
    name: str,
    topic: str,
    store: str,
    allowed_delay_s: int = PUBLISHING_DELAY_S,
    in_portions: bool = False,
    every: str | None = None,
) -> DataFrame:
    """Stream a topic into a table of channel `status`, `chatters`, `silences` or user `sessions`.

    If the topic was published live, `in_portions` can split its backlog into micro-batches.
    """
    if name not in MONITORS:
        raise ValueError(f"unknown monitor {name!r}; choose from {', '.join(MONITORS)}")
    monitor = MONITORS[name]
    folder = f"{store}/monitors/{name}"
    messages = get_accepted_messages(
        decode(_read_ordered_topic_stream(spark, topic, in_portions))
    )
    clock = EventClock(spark, folder, allowed_delay_s)
    clock.await_all(monitor.start(messages, clock, folder, every), every=every)
    return monitor.read(spark, folder)


def alert_live(
    spark: SparkSession,
    topic: str,
    store: str,
    allowed_delay_s: int = PUBLISHING_DELAY_S,
    in_portions: bool = False,
    every: str | None = None,
) -> DataFrame:
    """Detect per-channel spikes in a topic's chat activity and write them to an alerts table."""
    alerts = SpikeAlerts(spark, f"{store}/spikes")
    messages = get_accepted_messages(
        decode(_read_ordered_topic_stream(spark, topic, in_portions))
    )
    alerts.run(messages, EventClock(spark, alerts.folder, allowed_delay_s), every)
    return alerts.read()


def advance_clock(spark: SparkSession, store: str, to: datetime) -> None:
    """Advance event time so monitors and alerts in catch-up mode can close windows up to `to`."""
    for folder in ("spikes", *(f"monitors/{name}" for name in MONITORS)):
        EventClock(spark, f"{store}/{folder}").advance_to(to)


def boards(
    spark: SparkSession,
    store: str,
    metric: str | None = None,
    size: int = BOARD_SIZE,
    skip: int | None = None,
) -> DataFrame:
    """Read all four leaderboards, or only the one for `metric`."""
    board_config = Boards.of(metric, size=size, skip=skip)
    return (
        ServiceTables(spark, store)
        .scores.boards(board_config)
        .orderBy("metric", "place")
    )


def history(
    spark: SparkSession, store: str, channel: str, date_key: str | None = None
) -> DataFrame:
    """Read one channel's history for one day (default: today)."""
    return ServiceTables(spark, store).history.channel_day(channel, date_key)


def chart(
    spark: SparkSession,
    store: str,
    channel: str | None = None,
    metric: str = "activity",
    span: str = "10m",
    day: datetime | None = None,
) -> DataFrame:
    """Read a metric's time series for the last `10m`, `1h` or the full `day` (default: today).

    If no channel is given, uses the top-ranked channel for the metric.
    """
    if span not in CHART_RANGES:
        raise ValueError(
            f"unknown span {span!r}; choose from {', '.join(CHART_RANGES)}"
        )
    tables = ServiceTables(spark, store)
    value = metric_value(metric, tables.windows.size_s).alias(metric)
    series = expand_trailing_ranges(
        tables.charted(channel, metric, day), {span: CHART_RANGES[span]}
    )
    return series.select("channel", "window_end", value).orderBy("window_end")


def reset(spark: SparkSession, store: str, at: datetime | None = None) -> None:
    """Clear all leaderboards (default: now). Later windows repopulate them; history is kept."""
    reset_df = spark.range(1, numPartitions=1).select(
        timestamp_literal(at).alias("reset_ts")
    )
    ServiceTables(spark, store).scores.reset(reset_df)


def compact(spark: SparkSession, store: str) -> None:
    """Compact the history's multi-part date partitions to speed up reads."""
    ServiceTables(spark, store).history.compact()


def export(
    spark: SparkSession, store: str, folder: str, date_key: str | None = None
) -> None:
    """Export documents for the leaderboards and history (all dates or one) to a new folder."""
    tables = ServiceTables(spark, store)
    dates = None if date_key is None else [date_key]
    exports.export_history(tables.history.read(dates), f"{folder}/history")
    exports.export_boards(tables.scores.read(), f"{folder}/boards")
