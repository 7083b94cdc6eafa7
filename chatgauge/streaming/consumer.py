"""Streaming consumer that aggregates topic records into the history and scores tables.

A watermark would silently drop records that arrive after their windows have closed. The consumer
persists its panes in a table instead, so those records update the windows already stored. Every
record is therefore counted, rejected or logged as late, regardless of read order or batching.
"""

import threading
from collections.abc import Callable, Collection, Sequence
from contextlib import nullcontext
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chatgauge.functions.time import plus_seconds, utc
from chatgauge.operators.boards import latest_scores_from_status
from chatgauge.operators.envelope import (
    ALLOWED_DELAY_S,
    get_accepted_messages,
    decode,
    rejected,
)
from chatgauge.stores.layout import HighWaterMark
from chatgauge.stores.panes import PaneTable
from chatgauge.stores.service import ServiceTables
from chatgauge.streaming.runner import await_all, cached, start_foreach_batch, ticking


@dataclass(frozen=True)
class WindowTiming:
    """Controls when a window is first written and which records it includes.

    A window closes `delay_s` after its end. Records are windowed by event time, or by arrival time
    if `by_arrival` is set. With `drops_late`, records delayed by more than `delay_s` are routed to
    the late messages table instead.
    """

    delay_s: int = ALLOWED_DELAY_S
    by_arrival: bool = False
    drops_late: bool = False


BY_ARRIVAL = WindowTiming(delay_s=0, by_arrival=True)
ON_TIME_ONLY = WindowTiming(drops_late=True)


class LiveConsumer:
    """Writes each window to the history table when it closes, and updates the scores from it.

    Windows close according to the `now` clock, even when the topic is idle. If `now` is None, as in
    a replay, the timestamp of the latest counted record is used instead. If `documents` is set, the
    dashboard documents are refreshed too. Every write is an upsert, so micro-batch retries are
    idempotent.
    """

    def __init__(
        self,
        tables: ServiceTables,
        timing: WindowTiming = WindowTiming(),
        now: Callable[[], datetime] | None = utc,
        documents: bool = False,
    ) -> None:
        self._tables = tables
        self._timing = timing
        self._now = now
        self._documents = documents
        self._folder = f"{tables.folder}/live_consumer"
        self._panes = PaneTable(tables.spark, f"{self._folder}/panes", tables.windows)
        self._closed_s = HighWaterMark(tables.spark, f"{self._folder}/closed")
        self._writing = threading.Lock()

    def run(
        self,
        records: DataFrame,
        every: str | None = None,
        beside: Sequence[StreamingQuery] = (),
    ) -> None:
        """Consume a stream of records until it ends or a query in `beside` fails."""
        timer = (
            ticking(self._tables.spark, self.close_windows, every)
            if every
            else nullcontext()
        )
        with timer as timer_query:
            query = start_foreach_batch(
                records, self._apply, f"{self._folder}/checkpoint", every
            )
            await_all(query, beside=[*beside, timer_query] if timer_query else beside)
        self.close_windows()

    def close_windows(self) -> None:
        """Write the windows that have closed since the last record, according to `now`."""
        if self._now:
            with self._writing:
                self._store(int(utc(self._now()).timestamp()))

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        timing = self._timing
        ts = F.col("arrival_ts" if timing.by_arrival else "ts")
        is_rejected = F.col("outcome") == "rejected"
        is_late = (
            F.col("arrival_ts") > plus_seconds(ts, timing.delay_s)
        ) & timing.drops_late
        with cached(decode(batch_df)) as decoded:
            rejected_count, late_count, max_ts_s = decoded.agg(
                F.count_if(is_rejected),
                F.count_if(is_late),
                F.unix_seconds(F.max(F.when(~is_rejected & ~is_late, ts))),
            ).first()
            if rejected_count:
                self._tables.rejects.add(rejected(decoded))
            if late_count:
                self._tables.late.add(get_accepted_messages(decoded).where(is_late))
            if max_ts_s is not None:
                messages = (
                    get_accepted_messages(decoded).where(~is_late).withColumn("ts", ts)
                )
                now_s = int(utc(self._now()).timestamp()) if self._now else max_ts_s
                with self._writing:
                    self._store(now_s, batch_id, self._panes.add(messages, batch_id))

    def _store(
        self, now_s: int, batch_id: int | None = None, affected: Collection[int] = ()
    ) -> None:
        tables = self._tables
        previous_cutoff_s = self._closed_s.value()
        dates = []
        cutoff_s = now_s - self._timing.delay_s
        if previous_cutoff_s is not None:
            cutoff_s = max(cutoff_s, previous_cutoff_s)
        with cached(
            self._panes.changed_windows(previous_cutoff_s, cutoff_s, batch_id, affected)
        ) as status:
            if status.count():
                dates = tables.history.add_windows(status)
                tables.scores.upsert(
                    latest_scores_from_status(status, tables.windows.size_s)
                )
        if self._documents:
            tables.documents.refresh(dates)
        self._closed_s.raise_to(cutoff_s)
