"""Daily sketches of distinct chatters, used to estimate reach without rescanning messages."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from chatgauge.analytics.chatters import (
    DAILY_SKETCHES_SCHEMA,
    build_daily_sketches,
    estimate_reach,
)
from chatgauge.folders import repartition_for_write
from chatgauge.stores.layout import PartitionedTable


class ReachTable:
    """One bounded-size sketch per day, channel and game."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._dates = PartitionedTable(spark, path, DAILY_SKETCHES_SCHEMA, "date_key")

    def summarize(self, messages_df: DataFrame) -> None:
        """Replace the sketches for the dates in `messages_df`, leaving other dates unchanged."""
        sketches_df = repartition_for_write(
            build_daily_sketches(messages_df), "date_key"
        )
        self._dates.append(
            sketches_df, lambda date: f"{len(self._dates.parts(date)):08d}"
        )

    def read(self, dates: Iterable[str] | None = None) -> DataFrame:
        """Read the current sketches for `dates` (default: all)."""
        selected_dates = self._dates.values(dates)
        return self._dates.read_parts(
            (date, part)
            for date in selected_dates
            for part in self._dates.parts(date)[-1:]
        )

    def estimates(self, dates: Iterable[str] | None = None) -> DataFrame:
        """Return message counts and estimated distinct chatters for `dates`.

        Results are aggregated per channel, game, day and overall.
        """
        return estimate_reach(self.read(dates))
