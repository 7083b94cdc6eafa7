"""Stateless streaming jobs that rely on idempotent writes to their target tables."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from chatgauge.operators.boards import scores_from_writes
from chatgauge.operators.enrich import enrich_from_roster
from chatgauge.stores.events import EventTable
from chatgauge.stores.service import ServiceTables
from chatgauge.streaming.runner import start_foreach_batch


def start_history_sink(
    writes: DataFrame, tables: ServiceTables, every: str | None = None
) -> StreamingQuery:
    """Upsert a stream of sequence-numbered status writes into the history table."""
    return start_foreach_batch(
        writes,
        lambda batch_df, _: tables.history.apply_writes(batch_df),
        f"{tables.folder}/checkpoints/history_sink",
        every,
    )


def start_scores_sink(
    writes: DataFrame, tables: ServiceTables, every: str | None = None
) -> StreamingQuery:
    """Upsert scores from a stream of status writes, which must be in `write_seq` order."""
    return start_foreach_batch(
        writes,
        lambda batch_df, _: tables.scores.upsert(scores_from_writes(batch_df)),
        f"{tables.folder}/checkpoints/scores_sink",
        every,
    )


def start_enriched_lines(
    lines: DataFrame,
    roster: DataFrame,
    table: EventTable,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Enrich streamed chat lines from a static roster and add them to `table` without duplicates.

    Joining inside the micro-batch lets adaptive query execution broadcast a small roster or, if the
    roster is large, split a skewed channel's lines across several tasks.
    """
    return start_foreach_batch(
        lines,
        lambda batch_df, _: table.add(enrich_from_roster(batch_df, roster).distinct()),
        checkpoint,
        every,
    )
