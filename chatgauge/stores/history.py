"""The history table: one status row per channel and window, partitioned by date."""

import time
from collections import deque
from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatgauge.folders import repartition_for_write, materialize
from chatgauge.functions.time import HOUR_S, utc_date_key
from chatgauge.operators.history import HISTORY_KEY, POINT_COLUMNS, deduplicate_writes
from chatgauge.operators.keyed import latest, overlay
from chatgauge.operators.status import MEASURES, with_history_key
from chatgauge.schemas import STATUS_HISTORY_SCHEMA
from chatgauge.stores.layout import (
    COMPACTED_SUFFIX,
    HighWaterMark,
    PartitionedTable,
    part_number,
)

_HISTORY_TABLE_SCHEMA = f"{STATUS_HISTORY_SCHEMA}, is_computed BOOLEAN, part STRING"
_PRECEDENCE_COLUMNS = ("write_seq", "is_computed", "part")
_MIN_WRITE_SEQ = -(2**63)


class HistoryTable:
    """Status rows keyed by (`channel`, `date_key`, `time_ms`); the highest `write_seq` wins.

    A window computed from messages is assigned the highest `write_seq` so far and wins ties. It
    therefore overrides earlier writes, even if they are redelivered, but not later ones.

    Rewriting a full day every few seconds is too expensive for a streaming job, so the table is
    merge-on-read: an upsert appends a numbered part to each affected date, and readers deduplicate
    dates with multiple parts by key. A date that reaches `max_parts` parts is rewritten as a single
    part marked as compacted. Superseded parts are retained for `grace_s` seconds so that readers
    can finish, after which those written by the current run are deleted.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        max_parts: int = 360,
        grace_s: float = HOUR_S,
    ) -> None:
        self._dates = PartitionedTable(
            spark, path, _HISTORY_TABLE_SCHEMA, "date_key", retires=True
        )
        self._last_write = HighWaterMark(spark, f"{path}/_last_write")
        self._max_parts = max_parts
        self._grace_s = grace_s
        self._superseded = deque()

    def dates(self) -> list[str]:
        """List the dates that have data."""
        return self._dates.values()

    def read(self, dates: Iterable[str] | None = None) -> DataFrame:
        """Read the current rows for `dates` (default: all). Single-part dates need no shuffle."""
        return self._standing(dates).drop("is_computed")

    def channel_day(
        self, channel: str, date_key: str | None = None, as_of: datetime | None = None
    ) -> DataFrame:
        """Return a channel's points in time order for `date_key` (default: the date of `as_of`)."""
        day_df = self.read([utc_date_key(as_of) if date_key is None else date_key])
        return (
            day_df.where(F.col("channel") == channel)
            .select(*POINT_COLUMNS)
            .orderBy("time_ms")
        )

    def apply_writes(self, writes_df: DataFrame) -> None:
        """Upsert writes versioned by `write_seq`. Idempotent and independent of arrival order."""
        max_write_seq = writes_df.agg(F.max("write_seq")).first()[0]
        if max_write_seq is not None:
            self._last_write.raise_to(max_write_seq)
            self._upsert(
                deduplicate_writes(writes_df).withColumn("is_computed", F.lit(False))
            )

    def add_windows(self, status_df: DataFrame) -> list[str]:
        """Upsert computed windows at a cost independent of the table size.

        Returns the affected dates.
        """
        return self._upsert(self._as_writes(status_df))

    def merge_windows(self, status_df: DataFrame) -> DataFrame:
        """Upsert recomputed windows, writing only those that differ from the stored rows.

        Returns the updated table with each row's merge `outcome`.
        """
        if not self.dates():
            self.add_windows(status_df)
            return self.read().withColumn("outcome", F.lit("inserted"))
        updates_df = materialize(self._as_writes(status_df))
        affected_dates = _collect_date_keys(updates_df)
        existing_df = self._standing(affected_dates)
        unaffected_df = self.read(set(self.dates()) - affected_dates)
        self._upsert(updates_df.join(existing_df, updates_df.columns, "left_anti"))
        retained_df = unaffected_df.withColumn("outcome", F.lit("kept"))
        return (
            overlay(existing_df, updates_df, HISTORY_KEY)
            .drop("is_computed")
            .unionByName(retained_df)
        )

    def replace_windows(self, keys_df: DataFrame, status_df: DataFrame) -> None:
        """Replace the rows for `keys_df` with those in `status_df`, deleting keys with no match.

        Keys must be distinct. Dates with changes are rewritten in full; others are not rewritten.
        """
        updates_df = materialize(
            keys_df.join(self._as_writes(status_df), list(HISTORY_KEY), "left")
        )
        existing_df = self._standing(_collect_date_keys(updates_df))
        before_df = existing_df.select(
            *HISTORY_KEY, F.struct(*MEASURES).alias("before")
        )
        new_measures = F.when(F.col("is_computed"), F.struct(*MEASURES))
        comparison_df = updates_df.join(before_df, list(HISTORY_KEY), "left")
        if changed_dates := _collect_date_keys(
            comparison_df.where(~new_measures.eqNullSafe(F.col("before")))
        ):
            retained_df = existing_df.join(updates_df, list(HISTORY_KEY), "left_anti")
            merged_df = retained_df.unionByName(updates_df.where("is_computed"))
            self._rewrite(
                changed_dates, merged_df.where(F.col("date_key").isin(*changed_dates))
            )

    def compact(self, dates: Iterable[str] | None = None) -> None:
        """Compact dates that have multiple parts, clustering by channel for fast lookups."""
        if fragmented_dates := self._dates.scattered(self._dates.values(dates)):
            self._rewrite(fragmented_dates, self._standing(fragmented_dates))

    def _standing(self, dates: Iterable[str] | None) -> DataFrame:
        single_parts, parts_to_merge = [], []
        for date in self._dates.values(dates):
            parts = self._dates.current_parts([date])
            (single_parts if len(parts) == 1 else parts_to_merge).extend(parts)
        deduplicated_df = latest(
            self._dates.read_parts(parts_to_merge), HISTORY_KEY, _PRECEDENCE_COLUMNS
        )
        return (
            self._dates.read_parts(single_parts)
            .unionByName(deduplicated_df)
            .drop("part")
        )

    def _as_writes(self, status_df: DataFrame) -> DataFrame:
        max_write_seq = self._last_write.value()
        write_seq = F.lit(
            _MIN_WRITE_SEQ if max_write_seq is None else max_write_seq
        ).cast("long")
        return with_history_key(status_df).select(
            *HISTORY_KEY,
            *MEASURES,
            write_seq.alias("write_seq"),
            F.lit(True).alias("is_computed"),
        )

    def _upsert(self, df: DataFrame) -> list[str]:
        affected_dates = self._append(repartition_for_write(df, "date_key"))
        self.compact(self._dates.scattered(affected_dates, self._max_parts))
        while self._superseded and self._superseded[0][0] <= time.monotonic():
            self._dates.retire(self._superseded.popleft()[1])
        return affected_dates

    def _rewrite(self, dates: Iterable[str], df: DataFrame) -> None:
        superseded_parts = self._dates.current_parts(dates)
        self._append(
            df.repartitionByRange("date_key", "channel", "time_ms"), COMPACTED_SUFFIX
        )
        self._superseded.append((time.monotonic() + self._grace_s, superseded_parts))

    def _append(self, df: DataFrame, suffix: str = "") -> list[str]:
        def get_next_part_name(date: str) -> str:
            part_numbers = map(part_number, self._dates.parts(date))
            return f"{max(part_numbers, default=0) + 1:08d}{suffix}"

        sorted_df = df.sortWithinPartitions("date_key", "channel", "time_ms")
        return self._dates.append(sorted_df, get_next_part_name)


def _collect_date_keys(df: DataFrame) -> set[str]:
    return set(df.agg(F.collect_set("date_key")).first()[0])
