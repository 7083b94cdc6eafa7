"""Queries that transform topic records and messages into statuses, history and scores."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from chatgauge.folders import create_scratch_dir
from chatgauge.functions.metrics import WINDOW_S, engagement, scores
from chatgauge.functions.time import MINUTE_S
from chatgauge.jobs import consumer
from chatgauge.jobs.repair import repair_history
from chatgauge.jobs.service import run_service
from chatgauge.operators.status import SLIDE_S, Windows, window_status, with_history_key
from chatgauge.plans.defaults import SCORES_AS_OF, SERVICE_AS_OF
from chatgauge.sources.tables import read_table
from chatgauge.stores.service import ServiceTables


def _read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "chat_messages")


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "chat_topic")


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each topic record into a typed message or an error row, or mark it as rejected.

    Malformed records never fail the job. Those that are not strict JSON objects go to the rejects
    table; those with an invalid channel, viewers, game or message fall back to channel `Error`.
    """
    tables = ServiceTables(spark, create_scratch_dir(spark))
    return consumer.decode_records(_records(spark, data_dir), tables).drop(
        "arrival_ts", "payload"
    )


def channel_status(
    spark: SparkSession, data_dir: str, size_s: int = WINDOW_S, slide_s: int = SLIDE_S
) -> DataFrame:
    """Return message and token counts and latest viewers and game per channel and sliding window.

    These rows feed the history and leaderboards. Late and duplicate messages are counted, empty
    windows produce no row, and each window is keyed by its end date and time.
    """
    return with_history_key(
        window_status(_read_messages(spark, data_dir), Windows(size_s, slide_s))
    )


def tumbling_window_scores(
    spark: SparkSession, data_dir: str, size_s: int = MINUTE_S, slide_s: int = MINUTE_S
) -> DataFrame:
    """Return each channel's four scores for every one-minute tumbling window with messages.

    The windows do not overlap, so activity can be summed over any period. Engagement is a
    per-minute rate regardless of window size.
    """
    status = window_status(_read_messages(spark, data_dir), Windows(size_s, slide_s))
    return status.select("channel", "window_end", *scores(size_s))


def long_window_status(
    spark: SparkSession,
    data_dir: str,
    size_s: int = 10 * MINUTE_S,
    slide_s: int = SLIDE_S,
) -> DataFrame:
    """Return smoothed status and engagement over long windows that slide every ten seconds.

    Metrics for small channels are too noisy over a 30-second window. Engagement is not rounded.
    """
    status = window_status(_read_messages(spark, data_dir), Windows(size_s, slide_s))
    return status.withColumn("engagement", engagement(size_s))


def topic_to_history(
    spark: SparkSession, data_dir: str, size_s: int = WINDOW_S, slide_s: int = SLIDE_S
) -> DataFrame:
    """Run the batch consumer on the topic and return the stored history.

    This rebuilds the history from scratch or repairs it. Late records are counted, unparseable
    records go to the rejects table, and a rerun writes nothing.
    """
    tables = ServiceTables(spark, create_scratch_dir(spark), size_s, slide_s)
    return consumer.consume_to_history(_records(spark, data_dir), tables).drop(
        "write_seq"
    )


def fallback_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reassign invalid records to their original channels and return the repaired history.

    A record missing its game or viewer count is initially counted under `Error`, even if it has a
    channel. `repaired` counts the records restored to each window; the overall total is unchanged.
    """
    tables = ServiceTables(spark, create_scratch_dir(spark))
    records = _records(spark, data_dir)
    consumer.consume_to_history(records, tables)
    return repair_history(records, tables).drop("write_seq")


def topic_to_scores(
    spark: SparkSession, data_dir: str, as_of: datetime = SCORES_AS_OF
) -> DataFrame:
    """Run the batch consumer to upsert scores from the topic into the saved scores.

    A channel's latest window up to `as_of` replaces all four of its scores, unless the saved ones
    are newer. `outcome` reports the action taken for each channel.
    """
    tables = ServiceTables(spark, create_scratch_dir(spark))
    saved_scores = read_table(spark, data_dir, "saved_scores")
    return consumer.consume_to_scores(
        _records(spark, data_dir), tables, as_of, saved_scores
    )


def history_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the stored history by upserting windows recomputed from the message archive.

    The archive includes late messages that the streaming job missed, so it takes precedence. Dates
    outside the archive are left unchanged. `outcome` reports the action taken for each row.
    """
    tables = ServiceTables(spark, create_scratch_dir(spark))
    tables.history.apply_writes(read_table(spark, data_dir, "status_history"))
    return consumer.backfill_history(_read_messages(spark, data_dir), tables).drop(
        "write_seq"
    )


def scores_reset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the stored scores from windows that end after the latest operator reset.

    A reset removes long-inactive channels. It also excludes older windows that are written after
    the reset, and does not affect the history.
    """
    writes = read_table(spark, data_dir, "status_history")
    resets = read_table(spark, data_dir, "board_resets")
    return consumer.rebuild_scores(
        writes, resets, ServiceTables(spark, create_scratch_dir(spark))
    )


def chat_to_boards(
    spark: SparkSession, data_dir: str, as_of: datetime = SERVICE_AS_OF
) -> DataFrame:
    """Run the service end to end on raw pages and chat lines and return the four leaderboards.

    The run persists the roster, topic, rejects, history and scores. Each stage reads the stored
    output of the previous stage.
    """
    pages_path = f"{data_dir}/directory_pages.parquet"
    lines_path = f"{data_dir}/chat_lines.parquet"
    return run_service(spark, pages_path, lines_path, create_scratch_dir(spark), as_of)
