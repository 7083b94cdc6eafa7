"""Queries that ingest chat lines, enrich them and publish them to the message topic."""

from pyspark.sql import DataFrame, SparkSession

from chatgauge.folders import create_scratch_dir
from chatgauge.jobs.producer import ingest_logs, publish_lines
from chatgauge.operators.directory import read_directory
from chatgauge.operators.enrich import ENRICHED_LINES, enrich_as_of
from chatgauge.operators.envelope import WIRE_KEYS, encode, parse_records
from chatgauge.sources.logs import write_chat_logs
from chatgauge.sources.replay import replay, zip_replays
from chatgauge.sources.tables import read_table
from chatgauge.sources.topics import JsonLinesTopic
from chatgauge.stores.events import EventTable
from chatgauge.streaming.producer import LiveProducer
from chatgauge.streaming.runner import await_all
from chatgauge.streaming.sinks import start_enriched_lines


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "chat_lines")


def land_chat_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write chat lines as JSON log files and ingest them into a date-partitioned table.

    Log shippers can redeliver data, so lines are deduplicated by `seq` and reloading a file is
    idempotent. Message text and microsecond precision are preserved.
    """
    log_dir = create_scratch_dir(spark)
    write_chat_logs(_lines(spark, data_dir), log_dir)
    return ingest_logs(spark, log_dir, create_scratch_dir(spark)).select(
        "seq", "ts", "iso_time", "date_key", "channel", "user_name", "message"
    )


def enrich_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each line from a followed channel with that channel's point-in-time audience data.

    Each line is joined to the roster as of the latest valid poll at or before its timestamp.
    `poll_ts` identifies the poll that supplied the values. Lines from other channels are dropped.
    """
    directory = read_directory(read_table(spark, data_dir, "directory_pages"))
    return enrich_as_of(_lines(spark, data_dir), directory)


def enrich_current_roster(
    spark: SparkSession, data_dir: str, deliveries: int = 2
) -> DataFrame:
    """Enrich a stream of chat lines using only the saved roster and return the output table.

    This keeps chat flowing during a directory outage. Each line from a channel in the saved roster
    is stored exactly once, no matter how late a duplicate arrives.
    """
    table = EventTable(spark, create_scratch_dir(spark), ENRICHED_LINES)
    checkpoint_dir = create_scratch_dir(spark)
    roster_df = read_table(spark, data_dir, "saved_roster")
    for delivery in replay(_lines(spark, data_dir), "seq", deliveries):
        await_all(
            start_enriched_lines(delivery.stream, roster_df, table, checkpoint_dir)
        )
    return table.read().drop("date_key")


def encode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each archived message as a JSON record that can be republished to the topic.

    Records are compact JSON with seven keys in a fixed order and explicit nulls.
    """
    return encode(read_table(spark, data_dir, "chat_messages")).select("seq", "payload")


def publish_chat_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the batch producer and read the published records back from the topic.

    Lines are enriched as in `enrich_messages` and published once each, as JSON with no record key.
    """
    topic = JsonLinesTopic(spark, create_scratch_dir(spark))
    directory = read_directory(read_table(spark, data_dir, "directory_pages"))
    publish_lines(_lines(spark, data_dir), directory, topic)
    return parse_records(topic.read()).select(*WIRE_KEYS.values())


def publish_chat_stream(
    spark: SparkSession, data_dir: str, deliveries: int = 2
) -> DataFrame:
    """Run the streaming producer on chat lines and directory pages and return its published records.

    The output matches `publish_chat_topic` regardless of which stream is ahead or when the job is
    restarted.
    """
    topic = JsonLinesTopic(spark, create_scratch_dir(spark))
    producer = LiveProducer(spark, create_scratch_dir(spark), topic)
    for lines_delivery, pages_delivery in zip_replays(
        replay(_lines(spark, data_dir), "seq", deliveries),
        replay(read_table(spark, data_dir, "directory_pages"), "poll_ts", deliveries),
    ):
        await_all(producer.start(lines_delivery.stream, pages_delivery.stream))
    producer.finish()
    return parse_records(topic.read()).select(*WIRE_KEYS.values())
