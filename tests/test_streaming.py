"""Tests for streaming jobs. Each input batch is processed by a newly started query."""

import json
import os
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import StreamingQueryException

from chatgauge.operators.envelope import parse_records
from chatgauge.schemas import (
    CHAT_LINES_SCHEMA,
    CHAT_MESSAGES_SCHEMA,
    CHAT_TOPIC_SCHEMA,
    DIRECTORY_PAGES_SCHEMA,
)
from chatgauge.sources.replay import replay
from chatgauge.sources.topics import JsonLinesTopic, ParquetTopic
from chatgauge.stores.layout import SnapshotTable
from chatgauge.streaming import runner, windows
from chatgauge.streaming.alerts import SpikeAlerts
from chatgauge.streaming.clock import EventClock
from chatgauge.streaming.monitors import MONITORS
from chatgauge.streaming.producer import LiveProducer
from chatgauge.streaming.resends import start_resend_filter
from chatgauge.streaming.roster import LiveRoster
from chatgauge.streaming.runner import (
    await_all,
    read_committed_rows,
    start_parquet_sink,
)
from tests.build import (
    timestamp_at,
    eventually,
    fail_once,
    line,
    message,
    page,
    record,
    collect_sorted_rows,
    table,
)


@pytest.fixture
def aggregate(spark, tmp_path, inbox):
    """Provide a function that aggregates a batch and returns cumulative output and the state row count."""
    source = inbox(CHAT_MESSAGES_SCHEMA)
    clock = EventClock(spark, str(tmp_path))

    def run_batch(aggregation, schema, *rows, margin_ms=0):
        query = start_parquet_sink(
            aggregation(clock.watermarked(source.deliver(*rows), margin_ms)),
            str(tmp_path),
        )
        await_all(query)
        num_state_rows = sum(
            operator.numRowsTotal for operator in query.lastProgress.stateOperators
        )
        return (
            collect_sorted_rows(read_committed_rows(spark, str(tmp_path), schema)),
            num_state_rows,
        )

    return run_batch


def test_replay_splits_large_capture_into_extra_batches_preserving_rows_and_order(
    spark,
):
    rows_per_core = 100 // spark.sparkContext.defaultParallelism
    capture_df = spark.range(700).repartition(3)
    batches = [
        collect_sorted_rows(batch.rows)
        for batch in replay(capture_df, "id", 2, rows_per_core)
    ]
    assert [row for batch in batches for row in batch] == collect_sorted_rows(
        capture_df
    )
    assert [len(batch) for batch in batches] == pytest.approx([100] * 7, abs=10)


def test_clock_skew_does_not_close_windows_for_other_channels(aggregate):
    def run_batch(*rows):
        output, num_state_rows = aggregate(
            windows.channel_status, windows.STATUS_SCHEMA, *rows
        )
        return [(end, count) for _, end, count, *_ in output], num_state_rows

    # The state store holds one row per open pane: first at 0 and 500 s, then at 40 and 500 s.
    assert run_batch(message(1, 1), message(2, 500, "ahead", lag_s=-498)) == ([], 2)
    on_time_message = message(3, 2, lag_s=10)
    late_message = message(4, 2, lag_s=10.000001)
    closed_windows = [
        (timestamp_at(10), 2),
        (timestamp_at(20), 2),
        (timestamp_at(30), 2),
    ]
    assert run_batch(on_time_message, late_message, message(5, 40, "ahead")) == (
        closed_windows,
        2,
    )


@pytest.mark.parametrize("on_cluster", [False, True])
def test_out_of_order_message_merges_two_sessions(
    aggregate, tmp_path, monkeypatch, on_cluster
):
    monkeypatch.setattr(runner, "is_cluster", lambda _: on_cluster)

    def run_batch(*rows):
        margin_ms = windows.SESSION_MARGIN_MS
        return aggregate(
            windows.sessions, windows.SESSIONS_SCHEMA, *rows, margin_ms=margin_ms
        )[0]

    assert run_batch(message(1, 0), message(2, 310)) == []
    assert run_batch(message(3, 300, lag_s=10), message(4, 700)) == [
        ("a", "u", timestamp_at(0), timestamp_at(310), 3)
    ]
    assert any(tmp_path.rglob("*.changelog")) == on_cluster


def test_inactivity_is_reported_without_subsequent_messages(spark, tmp_path, aggregate):
    assert aggregate(
        windows.silences, windows.SILENCES_SCHEMA, message(1, 0, viewers=7)
    ) == ([], 1)
    EventClock(spark, str(tmp_path)).advance_to(timestamp_at(71))
    assert aggregate(windows.silences, windows.SILENCES_SCHEMA) == (
        [("a", timestamp_at(0), 7, "go")],
        0,
    )


def test_alert_cooldown_persists_across_restarts(spark, tmp_path, inbox):
    source = inbox(CHAT_MESSAGES_SCHEMA)
    clock = EventClock(spark, str(tmp_path))

    def simulate_spike(start_s, num_messages):
        rows = [message(start_s * 1_000 + n, start_s) for n in range(num_messages)]
        stream_df = source.deliver(
            message(-1, start_s - 1), *rows, message(-2, start_s + 20, "other")
        )
        alerts = SpikeAlerts(spark, str(tmp_path))
        await_all(alerts.start_detector(clock.watermarked(stream_df)))
        await_all(alerts.start_notifier())
        return collect_sorted_rows(alerts.read(), "slot_end", "message_count")

    assert simulate_spike(0, 10) == [(timestamp_at(10), 10)]
    assert simulate_spike(30, 20) == [(timestamp_at(10), 10)]
    assert simulate_spike(60, 40) == [(timestamp_at(10), 10), (timestamp_at(70), 40)]


def test_each_duplicate_extends_deduplication_ttl(spark, tmp_path, inbox, monkeypatch):
    source = inbox(CHAT_TOPIC_SCHEMA)
    deduped_topic = ParquetTopic(spark, f"{tmp_path}/clean")

    def run_batch(*rows):
        stream_df = source.deliver(
            *(
                (seq, timestamp_at(arrival_s), payload)
                for seq, arrival_s, payload in rows
            )
        )
        await_all(
            start_resend_filter(stream_df, deduped_topic, f"{tmp_path}/checkpoint")
        )

    run_batch((2, 0, "x"), (1, 0, "x"), (3, 0, None))
    fail_once(monkeypatch, ParquetTopic, "publish")
    with pytest.raises(StreamingQueryException, match="on purpose"):
        run_batch((4, 0, "x"), (5, 0, None), (6, 600, "x"))
    run_batch((7, 1_200, "x"), (8, 1_800.000001, "x"))
    assert collect_sorted_rows(deduped_topic.read(), "seq") == [(1,), (3,), (5,), (8,)]


def test_retry_of_published_batch_still_updates_deduplication_state(
    spark, tmp_path, inbox, monkeypatch
):
    source = inbox(CHAT_TOPIC_SCHEMA)
    deduped_topic = JsonLinesTopic(spark, f"{tmp_path}/clean")

    def run_batch(*rows):
        await_all(
            start_resend_filter(
                source.deliver(*rows), deduped_topic, f"{tmp_path}/checkpoint"
            )
        )

    fail_once(monkeypatch, JsonLinesTopic, "publish")
    with pytest.raises(StreamingQueryException, match="on purpose"):
        run_batch((1, timestamp_at(0), "x"))
    run_batch((2, timestamp_at(1), "x"), (3, timestamp_at(1), "y"))
    assert collect_sorted_rows(deduped_topic.read(), "payload") == [("x",), ("y",)]


def test_malformed_page_in_later_batch_invalidates_its_poll(
    spark, tmp_path, inbox, monkeypatch
):
    pages_source = inbox(DIRECTORY_PAGES_SCHEMA)

    def run_batch(*rows):
        roster = LiveRoster(spark, str(tmp_path), sweep_every=3)
        await_all(roster.start(pages_source.deliver(*rows)))
        return collect_sorted_rows(roster.read(), "channel", "viewers", "joined_at")

    row_a = ("a", 1, timestamp_at(0))
    row_b = ("b", 1, timestamp_at(0))
    actual = run_batch(page(1, 0, {"a": 1, "b": 1}), page(2, 20, {"c": 2}))
    assert actual == [row_a, row_b, ("c", 2, timestamp_at(20))]
    assert run_batch((3, timestamp_at(20), 100, None)) == [row_a, row_b]

    fail_once(monkeypatch, SnapshotTable, "write")
    with pytest.raises(StreamingQueryException, match="on purpose"):
        run_batch(page(4, 40, {}), page(5, 60, {"d": 3}))
    assert run_batch(page(6, 60, {"a": 3}, offset=100)) == [
        ("a", 3, timestamp_at(0)),
        ("d", 3, timestamp_at(60)),
    ]


@pytest.mark.parametrize("ahead", ["lines", "pages"])
def test_producer_output_is_independent_of_stream_arrival_order(
    spark, tmp_path, inbox, monkeypatch, ahead
):
    day_s = 86_400
    sources = {
        "lines": inbox(CHAT_LINES_SCHEMA),
        "pages": inbox(DIRECTORY_PAGES_SCHEMA),
    }
    batches = {
        "pages": [
            [
                page(1, -3 * day_s, {"a": 1}),
                page(2, -2 * day_s, {"b": 1}),
                page(3, 20, {"a": 2}),
            ],
            [page(4, 20, {"a": 3}, offset=100), page(5, 40, {"a": 4})],
        ],
        "lines": [
            [line(1, 20), line(2, 21, "#b"), line(3, 30)],
            [line(3, 30), line(4, -day_s), line(5, 40), line(6, -4 * day_s)],
        ],
    }
    topic = JsonLinesTopic(spark, f"{tmp_path}/topic")

    def run_producer():
        producer = LiveProducer(spark, str(tmp_path), topic, sweep_every=3)
        await_all(producer.start(sources["lines"].stream, sources["pages"].stream))
        return producer

    for name in sorted(batches, key=lambda name: name != ahead):
        for rows in batches[name]:
            sources[name].deliver(*rows)
            fail_once(monkeypatch, LiveProducer, "_apply")
            with pytest.raises(StreamingQueryException, match="on purpose"):
                run_producer()
            producer = run_producer()
    producer.finish()
    producer.finish()

    published = [
        json.loads(payload)
        for (payload,) in collect_sorted_rows(topic.read(), "payload")
    ]
    assert sorted((event["Message"], event["Viewers"]) for event in published) == [
        ("line 1", 3),
        ("line 3", 3),
        ("line 4", 1),
        ("line 5", 4),
    ]
    with pytest.raises(RuntimeError, match="finished"):
        run_producer()


def test_eager_producer_publishes_immediately_including_out_of_order_lines(
    spark, tmp_path, inbox
):
    lines_source = inbox(CHAT_LINES_SCHEMA)
    pages_source = inbox(DIRECTORY_PAGES_SCHEMA)
    topic = JsonLinesTopic(spark, f"{tmp_path}/topic")

    def run_producer():
        producer = LiveProducer(spark, str(tmp_path), topic, eager=True)
        await_all(producer.start(lines_source.stream, pages_source.stream))
        return collect_sorted_rows(parse_records(topic.read()), "message", "viewers")

    pages_source.deliver(page(1, -20, {"a": 1}), page(2, 0, {"a": 2}))
    lines_source.deliver(line(1, -10), line(2, 5))
    assert run_producer() == [("line 1", 1), ("line 2", 1)]
    pages_source.deliver(page(3, 20, {"a": 3}), page(4, -20, {"a": 9}))
    lines_source.deliver(line(0, -15), line(1, -10), line(2, 5), line(3, 25))
    assert run_producer() == [
        ("line 0", 1),
        ("line 1", 1),
        ("line 2", 1),
        ("line 3", 2),
    ]


def test_running_monitor_reports_inactivity_when_topic_is_idle(spark, tmp_path, inbox):
    monitor = MONITORS["silences"]
    clock = EventClock(spark, str(tmp_path))
    stream_df = inbox(CHAT_MESSAGES_SCHEMA).deliver(message(1, 0))
    query = monitor.start(stream_df, clock, str(tmp_path), "1 second")
    with ThreadPoolExecutor() as pool:
        future = pool.submit(clock.await_all, query, every="1 second")
        actual = eventually(
            lambda: collect_sorted_rows(monitor.read(spark, str(tmp_path)))
        )
        query.stop()
        future.result()
    assert actual == [("a", timestamp_at(0), 100, "go")]


def test_identical_line_in_file_arriving_after_ttl_is_not_deduplicated(spark, tmp_path):
    raw_topic = JsonLinesTopic(spark, f"{tmp_path}/raw")
    for arrival_s in (0, 3_000):
        raw_topic.publish(
            table(spark, CHAT_TOPIC_SCHEMA, [record(1, 0)]), str(arrival_s)
        )
        for file in (tmp_path / f"raw/batch={arrival_s}").iterdir():
            os.utime(file, (timestamp_at(arrival_s).timestamp(),) * 2)
        deduped_topic = ParquetTopic(spark, f"{tmp_path}/clean")
        await_all(
            start_resend_filter(
                raw_topic.stream(), deduped_topic, f"{tmp_path}/checkpoint"
            )
        )
    assert collect_sorted_rows(deduped_topic.read(), "arrival_ts") == [
        (timestamp_at(0),),
        (timestamp_at(3_000),),
    ]
