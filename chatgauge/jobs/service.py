"""End-to-end batch pipeline for the service."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from chatgauge.jobs.consumer import consume
from chatgauge.jobs.producer import publish_lines, store_roster
from chatgauge.operators.directory import read_directory
from chatgauge.sources.tables import read_parquet
from chatgauge.sources.topics import ParquetTopic
from chatgauge.stores.service import ServiceTables


def run_service(
    spark: SparkSession,
    pages_folder: str,
    lines_folder: str,
    output_folder: str,
    as_of: datetime | None = None,
    size_s: int | None = None,
    slide_s: int | None = None,
    top_n: int | None = None,
) -> DataFrame:
    """Compute the four leaderboards as of a given time from directory pages and chat lines.

    The roster, topic, rejects, history and scores are written under `output_folder`. If `top_n` is
    given, the roster only includes channels in the first `top_n` positions of the directory.
    """
    tables = ServiceTables(spark, output_folder, size_s, slide_s)
    topic = ParquetTopic(spark, f"{output_folder}/topic")

    directory = read_directory(
        read_parquet(spark, pages_folder, "directory_pages"), top_n
    )
    store_roster(directory, tables)
    publish_lines(read_parquet(spark, lines_folder, "chat_lines"), directory, topic)
    return consume(topic.read(), tables, as_of)
