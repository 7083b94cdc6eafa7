"""Batch consumer: builds history and scores from topic records or archived messages."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatgauge.folders import materialize
from chatgauge.functions.time import (
    from_history_key,
    timestamp_literal,
    plus_seconds,
    utc,
)
from chatgauge.operators.boards import (
    latest_scores_from_status,
    rank,
    scores_from_messages,
    scores_from_writes,
)
from chatgauge.operators.envelope import (
    get_accepted_messages,
    decode,
    get_malformed_records,
)
from chatgauge.operators.history import filter_as_of, with_window_end
from chatgauge.operators.status import window_status
from chatgauge.stores.service import ServiceTables


def decode_records(records: DataFrame, tables: ServiceTables) -> DataFrame:
    """Write malformed topic records to the rejects table, then decode all records.

    Finding rejects only parses non-canonical records, which is cheaper than persisting all
    decoded records.
    """
    tables.rejects.add(get_malformed_records(records))
    return decode(records)


def backfill_history(
    messages: DataFrame,
    tables: ServiceTables,
    first_end: datetime | None = None,
    last_end: datetime | None = None,
) -> DataFrame:
    """Upsert windowed `messages` into the history, and return it with each row's `outcome`.

    To backfill one time range, pass its first and last window ends. Other messages are not read.
    """
    message_filter = window_filter = F.lit(True)
    if first_end is not None:
        message_filter &= F.col("ts") >= plus_seconds(
            timestamp_literal(first_end), -tables.windows.size_s
        )
        window_filter &= F.col("window_end") >= timestamp_literal(first_end)
    if last_end is not None:
        message_filter &= F.col("ts") < timestamp_literal(last_end)
        window_filter &= F.col("window_end") <= timestamp_literal(last_end)
    status = window_status(messages.where(message_filter), tables.windows)
    return tables.history.merge_windows(status.where(window_filter))


def consume_to_history(records: DataFrame, tables: ServiceTables) -> DataFrame:
    """Aggregate topic records into windows, upsert them into the history, and return it."""
    backfill_history(get_accepted_messages(decode_records(records, tables)), tables)
    return tables.history.read()


def consume(
    records: DataFrame, tables: ServiceTables, as_of: datetime | None = None
) -> DataFrame:
    """Update the history and scores tables from topic records.

    Returns the leaderboards at `as_of` (default: now), even if the stored scores are newer.
    """
    closed_windows = with_window_end(
        filter_as_of(consume_to_history(records, tables), utc(as_of))
    )
    latest_scores = materialize(
        latest_scores_from_status(closed_windows, tables.windows.size_s)
    )
    tables.scores.upsert(latest_scores)
    return rank(tables.scores.since_reset(latest_scores))


def consume_to_scores(
    records: DataFrame,
    tables: ServiceTables,
    as_of: datetime | None = None,
    initial_scores: DataFrame | None = None,
) -> DataFrame:
    """Upsert scores from the windows closed by `as_of`, and return them with their `outcome`.

    If the scores table does not exist yet, it is seeded with `initial_scores`.
    """
    if initial_scores is not None and not tables.scores.exists():
        tables.scores.upsert(initial_scores)
    messages = get_accepted_messages(decode_records(records, tables))
    return tables.scores.upsert(scores_from_messages(messages, as_of, tables.windows))


def rebuild_scores(
    writes: DataFrame, resets: DataFrame, tables: ServiceTables
) -> DataFrame:
    """Rebuild scores: replay history writes up to the last reset, apply it, then replay the rest."""
    last_reset = resets.select(F.max("reset_ts")).scalar()
    is_pre_reset = F.coalesce(from_history_key() <= last_reset, F.lit(False))
    tables.scores.upsert(scores_from_writes(writes.where(is_pre_reset)))
    tables.scores.reset(resets)
    tables.scores.upsert(scores_from_writes(writes.where(~is_pre_reset)))
    return tables.scores.read()
