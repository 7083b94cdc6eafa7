"""The scores table that backs the leaderboards."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatgauge.operators.boards import Boards, rank
from chatgauge.operators.keyed import overlay
from chatgauge.schemas import BOARD_RESETS_SCHEMA, SCORES_SCHEMA
from chatgauge.stores.layout import SnapshotTable


class ScoresTable:
    """One row per channel with the four scores of its latest window. Only a reset removes rows."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._rows = SnapshotTable(spark, path, f"{SCORES_SCHEMA}, outcome STRING")
        self._last_reset = SnapshotTable(
            spark, f"{path}/last_reset", BOARD_RESETS_SCHEMA
        )

    def exists(self) -> bool:
        """Return whether a scores snapshot has been written."""
        return self._rows.version() is not None

    def read(self) -> DataFrame:
        """Read the current scores. Safe to call while a job is updating them."""
        return self.since_reset(self._rows.read()).drop("outcome")

    def boards(self, boards: Boards = Boards()) -> DataFrame:
        """Return the current leaderboards."""
        return rank(self.read(), boards)

    def upsert(self, scores_df: DataFrame) -> DataFrame:
        """Upsert all four scores for each channel, unless the stored window is more recent.

        Returns the updated table with each row's upsert `outcome`.
        """
        updates_df = self.since_reset(scores_df)
        return self._rows.write(
            overlay(self.read(), updates_df, ["channel"], age="window_end")
        )

    def reset(self, resets_df: DataFrame) -> None:
        """Clear the leaderboards of windows up to the latest `reset_ts`, including late arrivals.

        Only the timestamp is written, so a reset is safe while a job is updating the scores.
        """
        all_resets_df = self._last_reset.read().unionByName(resets_df)
        self._last_reset.write(all_resets_df.agg(F.max("reset_ts").alias("reset_ts")))

    def last_reset(self) -> Column:
        """Return the latest reset timestamp as a column, which is null if there has been no reset."""
        if self._last_reset.version() is None:
            return F.lit(None).cast("timestamp")
        return self._last_reset.read().scalar()

    def since_reset(self, scores_df: DataFrame) -> DataFrame:
        """Filter scores to windows that end after the latest reset, if there is one."""
        return scores_df.where(
            F.coalesce(F.col("window_end") > self.last_reset(), F.lit(True))
        )
