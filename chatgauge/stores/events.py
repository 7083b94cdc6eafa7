"""Deduplicated, date-partitioned event tables for chat lines, topic records and rejected records."""

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatgauge.folders import repartition_for_write
from chatgauge.functions.time import date_key
from chatgauge.schemas import CHAT_TOPIC_SCHEMA
from chatgauge.stores.layout import PartitionedTable

_INITIAL_LOAD = "first"


class EventTable:
    """Events keyed by `seq` and partitioned by a `date_key` derived from the `time` column.

    Incoming events are deduplicated against the table itself, so duplicates are detected however
    late they arrive and the upstream query needs no state. Each part after the initial load is
    named after its maximum `seq`, which lets a micro-batch skip parts below its `seq` range.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, time: str = "ts"
    ) -> None:
        self._dates = PartitionedTable(
            spark, path, f"{schema}, date_key STRING", "date_key"
        )
        self._time = time

    def read(self) -> DataFrame:
        """Read all events, including their `date_key`."""
        return self._dates.read()

    def add(self, events_df: DataFrame) -> None:
        """Insert events that are not already stored. `seq` must be unique within `events_df`."""
        if not self._dates.values():
            self._append(events_df, _INITIAL_LOAD)
            return
        events_df.persist()
        try:
            dates, min_seq, max_seq = self._extent(events_df)
            if dates:
                new_df = events_df.join(
                    self.stored_numbers(dates, min_seq, max_seq), "seq", "left_anti"
                )
                self._append(new_df, f"{max_seq}_{uuid.uuid4().hex}")
        finally:
            events_df.unpersist()

    def lacking(self, events_df: DataFrame) -> DataFrame:
        """Return the rows of `events_df` that are not already stored."""
        if not self._dates.values():
            return events_df
        return events_df.join(
            self.stored_numbers(*self._extent(events_df)), "seq", "left_anti"
        )

    def stored_numbers(
        self, dates: Iterable[str], min_seq: int, max_seq: int
    ) -> DataFrame:
        """Return the stored `seq` values in [`min_seq`, `max_seq`] for the given dates.

        A duplicate has the same date as its original, so other dates need not be scanned.
        """
        parts = (
            (date, part)
            for date in dates
            for part in self._dates.parts(date)
            if part == _INITIAL_LOAD or int(part.partition("_")[0]) >= min_seq
        )
        return (
            self._dates.read_parts(parts)
            .select("seq")
            .where(F.col("seq").between(min_seq, max_seq))
        )

    def _extent(self, events_df: DataFrame) -> tuple[list[str], int, int]:
        return events_df.agg(
            F.collect_set(date_key(self._time)), F.min("seq"), F.max("seq")
        ).first()

    def _append(self, events_df: DataFrame, part: str) -> None:
        dated_df = events_df.withColumn("date_key", date_key(self._time))
        sorted_df = repartition_for_write(dated_df, "date_key").sortWithinPartitions(
            "date_key", "seq"
        )
        self._dates.append(sorted_df, lambda _: part)


def open_dead_letter_table(spark: SparkSession, path: str) -> EventTable:
    """Open a table of unparseable topic records or log lines, with their raw payloads."""
    return EventTable(spark, path, CHAT_TOPIC_SCHEMA, time="arrival_ts")
