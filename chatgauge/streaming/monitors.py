"""Monitors: streaming aggregations over messages, each appending its finalized rows to a table."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from chatgauge.operators.envelope import from_known_users
from chatgauge.streaming import windows
from chatgauge.streaming.clock import EventClock
from chatgauge.streaming.runner import read_committed_rows, start_parquet_sink

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Monitor:
    """Applies `aggregate` to messages filtered by `keeps`. `columns` lists the required inputs.

    If `gap_s` is set, the output rows are sessions that close `gap_s` seconds after `last_ts`.
    """

    aggregate: Transform
    schema: str
    columns: Sequence[str]
    keeps: Transform = lambda messages: messages
    gap_s: int | None = None

    @property
    def margin_ms(self) -> int:
        """Extra watermark delay on top of the allowed delay."""
        return windows.SESSION_MARGIN_MS if self.gap_s else 0

    def start(
        self,
        messages: DataFrame,
        clock: EventClock,
        folder: str,
        every: str | None = None,
    ) -> StreamingQuery:
        """Start aggregating arrival-ordered messages, resuming from the checkpoint in `folder`."""
        on_time_messages = clock.watermarked(self.keeps(messages), self.margin_ms)
        return start_parquet_sink(self.aggregate(on_time_messages), folder, every)

    def read(self, spark: SparkSession, folder: str) -> DataFrame:
        """Return the rows finalized so far."""
        return read_committed_rows(spark, folder, self.schema)


_BASE_COLUMNS = ("ts", "arrival_ts", "channel")
_SENDER_COLUMNS = (*_BASE_COLUMNS, "user_name")
_AUDIENCE_COLUMNS = (*_BASE_COLUMNS, "seq", "viewers", "game")

MONITORS = {
    "status": Monitor(
        windows.channel_status, windows.STATUS_SCHEMA, (*_AUDIENCE_COLUMNS, "message")
    ),
    "chatters": Monitor(
        windows.distinct_chatters,
        windows.CHATTERS_SCHEMA,
        _SENDER_COLUMNS,
        from_known_users,
    ),
    "silences": Monitor(
        windows.silences,
        windows.SILENCES_SCHEMA,
        _AUDIENCE_COLUMNS,
        gap_s=windows.SILENCE_GAP_S,
    ),
    "sessions": Monitor(
        windows.sessions,
        windows.SESSIONS_SCHEMA,
        _SENDER_COLUMNS,
        from_known_users,
        windows.SESSION_GAP_S,
    ),
}
