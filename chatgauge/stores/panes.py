"""Streaming consumer state: partial aggregates per channel and pane, used to recompute windows."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatgauge.folders import repartition_for_write
from chatgauge.functions.time import MINUTE_S, floor_div
from chatgauge.operators.status import PANES, Windows, status_from_panes, compact_panes
from chatgauge.stores.layout import COMPACTED_SUFFIX, PartitionedTable

_TIME_BUCKET_S = 5 * MINUTE_S
# Look up at most this many time buckets by path. After a longer pause, list the partitions instead.
_TIME_BUCKET_COUNT_THRESHOLD = 12
_PANE_TABLE_SCHEMA = f"{PANES}, stretch BIGINT, part STRING"


class PaneTable:
    """Panes partitioned by time bucket (`stretch`), with one part per step that wrote to a bucket.

    A step reads only the buckets around those it affects, so its cost does not grow with the table
    and arbitrarily late messages can be added. A bucket with no writes for `idle_steps` steps is
    compacted into one part, and the small parts written by the current run are deleted.
    """

    def __init__(
        self, spark: SparkSession, path: str, windows: Windows, idle_steps: int = 12
    ) -> None:
        if idle_steps < 1:
            raise ValueError("a step that may yet be retried must keep its own part")
        self._table = PartitionedTable(
            spark, path, _PANE_TABLE_SCHEMA, "stretch", retires=True
        )
        self._windows = windows
        self._stretch_s = max(_TIME_BUCKET_S, windows.size_s)
        self._idle_steps = idle_steps
        self._last_steps = {}

    def add(self, messages_df: DataFrame, step: int) -> list[int]:
        """Write one step's panes and return the affected time buckets. Retries are idempotent."""
        pane_s = self._windows.pane_s
        bucket = floor_div(F.col("pane") * pane_s, self._stretch_s)
        panes_df = repartition_for_write(
            compact_panes(messages_df, pane_s).withColumn("stretch", bucket), "stretch"
        )
        affected_buckets = self._table.append(panes_df, lambda _: str(step))
        self._last_steps.update(dict.fromkeys(affected_buckets, step))
        self._compact(step - self._idle_steps)
        return list(map(int, affected_buckets))

    def changed_windows(
        self,
        after_s: int | None,
        through_s: int,
        step: int | None = None,
        affected_buckets: Collection[int] = (),
    ) -> DataFrame:
        """Compute the status of new or changed windows that end at or before `through_s`.

        A window is new if it ends after `after_s`, and changed if `step` added data to it in one of
        the `affected_buckets`. Times are Unix epoch seconds.
        """
        nearby_buckets = {
            bucket + offset for bucket in affected_buckets for offset in (-1, 0, 1)
        }
        buckets = sorted(nearby_buckets.union(self._between(after_s, through_s)))
        panes_df = self._table.read_parts(self._table.current_parts(buckets))
        added_in_step = (F.col("part") == str(step)).cast("long")
        status_df = status_from_panes(
            panes_df.withColumn("added", added_in_step), self._windows, ["added"]
        )
        end_s = F.unix_seconds("window_end")
        is_new = F.lit(True) if after_s is None else end_s > after_s
        return status_df.where(
            (end_s <= through_s) & (is_new | (F.col("added") > 0))
        ).drop("added")

    def _compact(self, cutoff_step: int) -> None:
        """Compact the time buckets that have had no writes after `cutoff_step`."""
        idle_buckets = [
            bucket for bucket, step in self._last_steps.items() if step <= cutoff_step
        ]
        part_names = {
            bucket: f"{self._last_steps.pop(bucket)}{COMPACTED_SUFFIX}"
            for bucket in idle_buckets
        }
        if parts := self._table.current_parts(self._table.scattered(idle_buckets)):
            panes_df = self._table.read_parts(parts).drop("part")
            self._table.append(panes_df.hint("rebalance", "stretch"), part_names.get)
            self._table.retire(parts)

    def _between(self, after_s: int | None, through_s: int) -> Collection[int]:
        last_bucket = through_s // self._stretch_s
        if after_s is None:
            return [
                bucket
                for bucket in map(int, self._table.values())
                if bucket <= last_bucket
            ]
        bucket_range = range(
            (after_s - self._windows.size_s) // self._stretch_s, last_bucket + 1
        )
        if len(bucket_range) <= _TIME_BUCKET_COUNT_THRESHOLD:
            return bucket_range
        return [
            bucket
            for bucket in map(int, self._table.values())
            if bucket in bucket_range
        ]
