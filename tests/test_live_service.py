"""Test the live consumer and the services built on it. Malformed inputs are synthetic."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from chatgauge.functions.time import utc
from chatgauge.schemas import (
    BOARD_RESETS_SCHEMA,
    CHAT_LINES_SCHEMA,
    CHAT_TOPIC_SCHEMA,
    DIRECTORY_PAGES_SCHEMA,
    READ_REQUESTS_SCHEMA,
)
from chatgauge.sources.logs import stream_chat_logs, write_chat_logs
from chatgauge.sources.topics import open_topic
from chatgauge.stores.history import HistoryTable
from chatgauge.stores.selection import Selection
from chatgauge.stores.service import ServiceTables
from chatgauge.streaming.clicks import ClickChartPublisher
from chatgauge.streaming.consumer import (
    BY_ARRIVAL,
    ON_TIME_ONLY,
    LiveConsumer,
    WindowTiming,
)
from chatgauge.streaming.dashboard import DashboardFeed
from chatgauge.streaming.producer import LiveProducer
from chatgauge.streaming.runner import await_all, start_foreach_batch
from chatgauge.streaming.service import LiveService
from tests.build import (
    timestamp_at,
    eventually,
    fail_once,
    line,
    page,
    record,
    collect_sorted_rows,
    table,
    write,
    writes,
)


@pytest.fixture
def tables(spark, tmp_path):
    return ServiceTables(spark, str(tmp_path))


def collect_history_counts(tables):
    return collect_sorted_rows(
        tables.history.read(), "channel", "time_ms", "message_count"
    )


def test_consumer_recovers_from_failure_between_history_and_score_writes(
    spark, tables, inbox, monkeypatch
):
    topic = inbox(CHAT_TOPIC_SCHEMA)

    def consume():
        LiveConsumer(tables, BY_ARRIVAL, now=None).run(topic.stream)

    topic.deliver(record(1, 1), (2, timestamp_at(2), '{"Ti'))
    consume()
    assert tables.history.read().isEmpty()

    topic.deliver(record(3, -3_000, lag_s=3_009), record(4, 20, "b"))
    fail_once(monkeypatch, HistoryTable, "add_windows")
    with pytest.raises(StreamingQueryException, match="on purpose"):
        consume()
    assert spark.streams.active == []
    consume()

    assert collect_history_counts(tables) == [("a", 10_000, 2), ("a", 20_000, 2)]
    assert collect_sorted_rows(
        tables.scores.read(), "window_end", "activity_score"
    ) == [(timestamp_at(20), 2.0)]
    assert collect_sorted_rows(tables.rejects.read(), "seq") == [(2,)]


@pytest.mark.parametrize("scheme", ["", "jsonl:"])
def test_every_published_line_is_counted_or_recorded_as_late(
    spark, tmp_path, inbox, scheme
):
    lines = inbox(CHAT_LINES_SCHEMA)
    pages = inbox(DIRECTORY_PAGES_SCHEMA)
    start_time = utc()
    topic = open_topic(spark, f"{scheme}{tmp_path}/topic")
    stores = {
        timing: ServiceTables(spark, f"{tmp_path}/store{index}")
        for index, timing in enumerate([WindowTiming(), BY_ARRIVAL, ON_TIME_ONLY])
    }
    pages.deliver(page(1, 0, {"a": 1}), page(2, 900, {"a": 1}))
    for batch in (
        [line(1, 1), line(2, 100)],
        [line(3, 50), line(2, 100), line(4, 200)],
    ):
        producer = LiveProducer(spark, str(tmp_path), topic)
        await_all(producer.start(lines.deliver(*batch), pages.stream))
        for timing, tables in stores.items():
            LiveConsumer(tables, timing, now=lambda: timestamp_at(10**10)).run(
                topic.stream()
            )

    assert min(collect_sorted_rows(topic.read(), "arrival_ts")) > (start_time,)
    assert [
        sum(n for *_, n in collect_history_counts(tables)) / 3
        for tables in stores.values()
    ] == [4, 4, 0]
    assert [tables.late.read().count() for tables in stores.values()] == [0, 0, 4]


def test_backlog_drains_in_micro_batches_and_late_records_update_stored_windows(
    spark, tables, tmp_path
):
    topic = open_topic(spark, f"{tmp_path}/topic")
    for seq, second in enumerate([305, 295, 305]):
        topic.publish(
            table(spark, CHAT_TOPIC_SCHEMA, [record(seq, second, Viewers=seq + 1)]),
            str(seq),
        )
    LiveConsumer(tables).run(topic.stream(max_bytes=1))

    assert len(list((tmp_path / "live_consumer/checkpoint/commits").glob("[0-9]"))) == 3
    assert collect_sorted_rows(
        tables.history.read(), "time_ms", "message_count", "viewers"
    ) == [
        (300_000, 1, 2),
        (310_000, 3, 3),
        (320_000, 3, 3),
        (330_000, 2, 3),
    ]
    assert collect_sorted_rows(
        tables.scores.read(), "window_end", "activity_score"
    ) == [(timestamp_at(330), 2.0)]


def test_idle_topic_closes_windows_and_rewrites_only_affected_documents(
    spark, tables, inbox, tmp_path
):
    records_df, current_time = inbox(CHAT_TOPIC_SCHEMA).deliver(
        record(1, -100), record(2, 1)
    ), timestamp_at(5)
    consumer = LiveConsumer(
        tables, BY_ARRIVAL, now=lambda: current_time, documents=True
    )

    def collect_documents(date_key):
        return collect_sorted_rows(
            tables.documents.read().where(F.col("date_key") == date_key), "document"
        )

    with ThreadPoolExecutor() as pool:
        consumer_future = pool.submit(consumer.run, records_df, "1 second")
        assert eventually(
            lambda: collect_documents("20240229")
        ) and not collect_documents("20240301")
        current_time = timestamp_at(10)
        actual = eventually(lambda: collect_documents("20240301"))
        for query in spark.streams.active:
            if "FileStreamSource" in query.lastProgress.sources[0].description:
                query.stop()
        consumer_future.result()
    expected_point = (
        '{"date":"20240301","count":1,"time":10000,"viewers":100,"messageLength":1}'
    )
    assert actual == [(f'{{"channelName":"a","channelViews":[{expected_point}]}}',)]
    assert len(list((tmp_path / "documents/day=20240229").glob("version=*"))) == 1


def test_service_follows_top_channels_and_quarantines_malformed_lines(
    spark, tmp_path, inbox
):
    tables = ServiceTables(spark, f"{tmp_path}/store", 60, 60)
    logs_dir = tmp_path / "logs"
    write_chat_logs(
        table(spark, CHAT_LINES_SCHEMA, [line(1, 1), line(2, 2, "#b"), line(3, 3)]),
        str(logs_dir),
    )
    malformed_lines = ['{"seq": 4, "ts": "2024-', '{"seq": 5}', "[]"]
    (logs_dir / "damaged.json").write_text("\n".join(malformed_lines))
    pages_df = inbox(DIRECTORY_PAGES_SCHEMA).deliver(page(1, 0, {"a": 500, "b": 40}))

    service = LiveService(tables, followed=1)
    service.catch_up(stream_chat_logs(spark, str(logs_dir)), pages_df, finish=True)
    assert collect_history_counts(tables) == [("a", 60_000, 2)]
    assert collect_sorted_rows(tables.scores.read(), "engagement_score") == [(4.0,)]
    assert collect_sorted_rows(service.producer.rejects.read(), "payload") == sorted(
        zip(malformed_lines)
    )


def test_channel_clicks_keep_selected_metric_across_failed_batch(
    spark, tables, inbox, monkeypatch
):
    history_writes = [
        write(1, "a", 0, 9, 7),
        write(2, "b", 0),
        write(3, "b", 10, 2, 5),
        write(4, "b", 610),
    ]
    tables.history.apply_writes(writes(spark, history_writes))
    requests = inbox(READ_REQUESTS_SCHEMA)

    def process_clicks(*rows):
        await_all(ClickChartPublisher(tables).start(requests.deliver(*rows)))

    process_clicks(
        (1, timestamp_at(5), "viewers", None, None),
        (2, timestamp_at(6), "history", None, None),
    )
    fail_once(monkeypatch, ClickChartPublisher, "_apply")
    with pytest.raises(StreamingQueryException, match="on purpose"):
        process_clicks((3, timestamp_at(9_000), "history", "b", None))
    process_clicks((4, timestamp_at(9_001), "history", "B", None))
    assert collect_sorted_rows(ClickChartPublisher(tables).read()) == [
        (1, "viewers", "a", timestamp_at(0), 7.0),
        (3, "viewers", "b", timestamp_at(10), 5.0),
        (3, "viewers", "b", timestamp_at(610), 100.0),
    ]
    assert tables.selection.read() == ("B", "viewers")


@pytest.fixture
def consumed(tables, inbox):
    records = [record(1, 1), record(2, 2, "b"), record(3, 11), record(4, 20)]
    LiveConsumer(tables, BY_ARRIVAL, now=None).run(
        inbox(CHAT_TOPIC_SCHEMA).deliver(*records)
    )
    return tables


def test_dashboard_refreshes_with_increasing_staleness_while_stream_is_idle(consumed):
    seconds = iter(range(25, 10_000, 5))
    feed = DashboardFeed(consumed, now=lambda: timestamp_at(next(seconds)))
    with feed.refreshing("1 second"):
        eventually(lambda: feed.latest().where("refresh_id >= 2").count())

    staleness = collect_sorted_rows(
        feed.recent_refreshes().select("refresh_id", "staleness_s").distinct()
    )
    assert staleness[:3] == [(1, 5.0), (2, 10.0), (3, 15.0)]
    series = collect_sorted_rows(
        feed.latest().where("panel = 'series'"), "channel", "window_end", "value"
    )
    assert series == [("a", timestamp_at(10), 1.0), ("a", timestamp_at(20), 2.0)]
    leaderboard_df = feed.latest().where("panel = 'board'")
    columns = ("metric", "place", "channel", "value", "window_end")
    assert collect_sorted_rows(leaderboard_df, *columns) == collect_sorted_rows(
        consumed.scores.boards()
    )


def test_refresh_reflects_reset_and_selection_and_expires_old_refreshes(
    spark, consumed
):
    feed = DashboardFeed(consumed, now=lambda: timestamp_at(300), kept=2)

    def refresh_and_collect():
        feed.refresh()
        return collect_sorted_rows(
            feed.latest(), "panel", "metric", "channel", "value", "staleness_s"
        )

    refresh_and_collect()
    consumed.scores.reset(table(spark, BOARD_RESETS_SCHEMA, [(timestamp_at(25),)]))
    assert refresh_and_collect() == [
        ("selection", "activity", "a", None, 275.0),
        ("series", "activity", "a", 1.0, 275.0),
        ("series", "activity", "a", 2.0, 275.0),
    ]
    consumed.selection.write(Selection("b", "viewers"))
    assert refresh_and_collect()[1:] == [("series", "viewers", "b", 100.0, 275.0)] * 2
    assert collect_sorted_rows(
        feed.recent_refreshes().select("refresh_id").distinct()
    ) == [(2,), (3,)]


def test_dashboard_failure_stops_concurrent_query(spark, tables, inbox, monkeypatch):
    fail_once(monkeypatch, DashboardFeed, "refresh")
    main_query = start_foreach_batch(
        inbox(CHAT_TOPIC_SCHEMA).stream, lambda *_: None, tables.folder, "1 second"
    )
    feed = DashboardFeed(tables)
    with pytest.raises(
        StreamingQueryException, match="on purpose"
    ), feed.refreshing() as refresh_query:
        await_all(main_query, beside=[refresh_query])
    assert spark.streams.active == []
