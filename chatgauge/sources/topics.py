"""Transports for the message topic. All of them carry (`seq`, `arrival_ts`, `payload`) records."""

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatgauge import folders
from chatgauge.schemas import CHAT_TOPIC_SCHEMA
from chatgauge.sources.tables import (
    stream_folder,
    create_stream_reader,
    read_text_records,
)
from chatgauge.stores.events import EventTable

_KAFKA_PARTITION_BITS = 16
_TYPICAL_RECORD_BYTES = 256


class Topic(Protocol):
    """Transport interface for producers and consumers."""

    def publish(self, records_df: DataFrame, batch_id: str) -> None:
        """Publish records. `batch_id` identifies the call so that retries can be detected.

        Records are still evaluated on a retry, or a stateful query would not commit its state.
        """

    def read(self) -> DataFrame:
        """Read all records published so far."""

    def stream(self, max_bytes: int | None = None) -> DataFrame:
        """Stream all records, limiting each micro-batch to about `max_bytes` if set."""


class ParquetTopic:
    """A topic backed by a date-partitioned Parquet table. Preserves `seq` and deduplicates on it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark, self._folder = spark, path
        self._table = EventTable(spark, path, CHAT_TOPIC_SCHEMA, time="arrival_ts")

    def publish(self, records_df: DataFrame, batch_id: str) -> None:
        self._table.add(records_df)

    def read(self) -> DataFrame:
        return self._table.read().drop("date_key")

    def stream(self, max_bytes: int | None = None) -> DataFrame:
        return stream_folder(self._spark, self._folder, CHAT_TOPIC_SCHEMA, max_bytes)


@dataclass(frozen=True)
class JsonLinesTopic:
    """A topic backed by text files with one raw payload per line. Writes are idempotent per batch."""

    spark: SparkSession
    folder: str

    def publish(self, records_df: DataFrame, batch_id: str) -> None:
        target_path = f"{self.folder}/batch={batch_id}"
        with folders.staging(self.spark, self.folder) as staging_path:
            records_df.select("payload").write.text(staging_path)
            if not folders.exists(self.spark, target_path):
                folders.move(self.spark, staging_path, target_path)

    def read(self) -> DataFrame:
        return read_text_records(
            self.spark.read, folders.ensure(self.spark, self.folder)
        )

    def stream(self, max_bytes: int | None = None) -> DataFrame:
        reader = create_stream_reader(self.spark, max_bytes)
        return read_text_records(reader, folders.ensure(self.spark, self.folder))


def from_kafka_rows(kafka_df: DataFrame) -> DataFrame:
    """Convert Kafka source rows to topic records. `seq` increases within each Kafka partition."""
    return kafka_df.select(
        (F.shiftleft("offset", _KAFKA_PARTITION_BITS) + F.col("partition")).alias(
            "seq"
        ),
        F.col("timestamp").alias("arrival_ts"),
        F.col("value").cast("string").alias("payload"),
    )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic of unkeyed records. Requires the `spark-sql-kafka-0-10` package.

    Spark's Kafka sink has at-least-once semantics, so a retried batch is published again.
    """

    spark: SparkSession
    servers: str
    name: str = "chat"

    def publish(self, records_df: DataFrame, batch_id: str) -> None:
        writer = records_df.select(F.col("payload").alias("value")).write
        self._connect(writer).option("topic", self.name).save()

    def read(self) -> DataFrame:
        return self._records(self.spark.read)

    def stream(self, max_bytes: int | None = None) -> DataFrame:
        reader = self.spark.readStream
        if max_bytes is not None:
            reader = reader.option(
                "maxOffsetsPerTrigger", max(max_bytes // _TYPICAL_RECORD_BYTES, 1)
            )
        return self._records(reader)

    def _connect(self, reader_or_writer):
        return reader_or_writer.format("kafka").option(
            "kafka.bootstrap.servers", self.servers
        )

    def _records(self, reader) -> DataFrame:
        kafka_reader = self._connect(reader).options(
            subscribe=self.name, startingOffsets="earliest"
        )
        return from_kafka_rows(kafka_reader.load())


def open_topic(spark: SparkSession, uri: str) -> Topic:
    """Open the topic at `kafka://servers/name`, `jsonl:path` or a Parquet directory path."""
    if uri.startswith("kafka://"):
        return KafkaTopic(spark, *uri.removeprefix("kafka://").split("/", 1))
    if uri.startswith("jsonl:"):
        return JsonLinesTopic(spark, uri.removeprefix("jsonl:"))
    return ParquetTopic(spark, uri)
