"""Tests for the file-based and Kafka topic backends."""

import pytest

from chatgauge.schemas import CHAT_TOPIC_SCHEMA
from chatgauge.sources.topics import KafkaTopic, from_kafka_rows, open_topic
from chatgauge.streaming.runner import (
    await_all,
    read_committed_rows,
    start_parquet_sink,
)
from tests.build import timestamp_at, record, collect_sorted_rows, table


@pytest.mark.parametrize("scheme", ["", "jsonl:"])
def test_file_topic_publishes_idempotently_and_supports_batch_and_streaming_reads(
    spark, tmp_path, scheme
):
    topic = open_topic(spark, f"{scheme}{tmp_path}/topic")
    assert topic.read().isEmpty()
    batches = {
        "0": [record(1, -1), record(2, -1)],
        "1": [record(3, 1, Message="two\r\nlines")],
    }
    for batch_id in ("0", "1", "0"):
        topic.publish(table(spark, CHAT_TOPIC_SCHEMA, batches[batch_id]), batch_id)

    expected_payloads = sorted(
        (payload,) for batch in batches.values() for *_, payload in batch
    )
    assert collect_sorted_rows(topic.read(), "payload") == expected_payloads
    await_all(start_parquet_sink(topic.stream(), f"{tmp_path}/copy"))
    assert collect_sorted_rows(
        read_committed_rows(spark, f"{tmp_path}/copy", CHAT_TOPIC_SCHEMA)
    ) == collect_sorted_rows(topic.read())


def test_kafka_sequence_numbers_are_unique_and_ordered_by_offset(spark):
    kafka_df = spark.createDataFrame(
        [
            (1, 5, timestamp_at(0), "é".encode()),
            (0, 6, timestamp_at(1), None),
            (0, 5, timestamp_at(2), b"x"),
        ],
        "partition INT, offset BIGINT, timestamp TIMESTAMP, value BINARY",
    )
    records = collect_sorted_rows(from_kafka_rows(kafka_df))
    assert len({seq for seq, *_ in records}) == 3
    assert [rest for _, *rest in records] == [
        [timestamp_at(2), "x"],
        [timestamp_at(0), "é"],
        [timestamp_at(1), None],
    ]


def test_open_topic_parses_servers_and_topic_from_kafka_uri(spark):
    assert open_topic(spark, "kafka://a:1,b:2/raw") == KafkaTopic(
        spark, "a:1,b:2", "raw"
    )
    assert open_topic(spark, "kafka://a:1").name == "chat"
