"""Batch producer: publishes to the message topic from ingested logs and directory pages."""

from pyspark.sql import DataFrame, SparkSession

from chatgauge.functions.time import iso_time
from chatgauge.operators.directory import Directory
from chatgauge.operators.enrich import enrich_as_of, parse_channel_names
from chatgauge.operators.envelope import encode
from chatgauge.operators.roster import SWEEP_EVERY, build_roster_versions
from chatgauge.sources.logs import get_corrupt_records, read_chat_logs
from chatgauge.sources.topics import Topic
from chatgauge.stores.events import EventTable, open_dead_letter_table
from chatgauge.stores.service import ServiceTables

_LANDED_LINES_SCHEMA = "seq BIGINT, ts TIMESTAMP, iso_time STRING, channel STRING, user_name STRING, message STRING"


def ingest_logs(spark: SparkSession, logs_folder: str, table_folder: str) -> DataFrame:
    """Ingest chat logs into a date-partitioned table, deduplicating events, and return the table.

    Corrupt records go to the dead-letter table in the `_rejects` subfolder.
    """
    table = EventTable(spark, table_folder, _LANDED_LINES_SCHEMA)
    logs = read_chat_logs(spark, logs_folder)
    open_dead_letter_table(spark, f"{table_folder}/_rejects").add(
        get_corrupt_records(logs)
    )
    lines = parse_channel_names(logs.where("damaged IS NULL")).distinct()
    table.add(lines.withColumn("iso_time", iso_time("ts")))
    return table.read()


def store_roster(
    directory: Directory, tables: ServiceTables, sweep_every: int = SWEEP_EVERY
) -> DataFrame:
    """Rebuild and return the roster versions table."""
    return tables.roster.write(build_roster_versions(directory, sweep_every))


def publish_lines(
    lines: DataFrame,
    directory: Directory,
    topic: Topic,
    batch: str = "all",
    sweep_every: int = SWEEP_EVERY,
) -> None:
    """Publish lines from tracked channels, enriched with roster values as of their event time."""
    topic.publish(encode(enrich_as_of(lines, directory, sweep_every)), batch)
