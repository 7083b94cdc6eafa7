"""The tables for one service deployment, stored under a common root directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatgauge import folders
from chatgauge.functions.time import utc_date_key
from chatgauge.operators.boards import Boards
from chatgauge.operators.history import with_window_end
from chatgauge.operators.status import Windows
from chatgauge.schemas import CHAT_MESSAGES_SCHEMA
from chatgauge.stores.documents import DocumentTable
from chatgauge.stores.events import EventTable, open_dead_letter_table
from chatgauge.stores.history import HistoryTable
from chatgauge.stores.roster import open_roster_versions_table
from chatgauge.stores.scores import ScoresTable
from chatgauge.stores.selection import SelectionTable


class ServiceTables:
    """The tables under `path` that batch and streaming jobs write and the dashboard reads.

    The window size and slide can be configured only while the store is new. Later jobs reuse those
    settings, and requesting different ones raises a ValueError.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        size_s: int | None = None,
        slide_s: int | None = None,
    ) -> None:
        self.spark, self.folder = spark, path
        self.roster = open_roster_versions_table(spark, f"{path}/roster")
        self.rejects = open_dead_letter_table(spark, f"{path}/rejects")
        self.late = EventTable(spark, f"{path}/late", CHAT_MESSAGES_SCHEMA)
        self.history = HistoryTable(spark, f"{path}/history")
        self.scores = ScoresTable(spark, f"{path}/scores")
        self.documents = DocumentTable(
            spark, f"{path}/documents", self.history, self.scores
        )
        self.selection = SelectionTable(spark, f"{path}/selection")
        self.windows = self._settle_windows(size_s, slide_s)

    def charted(
        self, channel: str | None, metric: str, day: datetime | None = None
    ) -> DataFrame:
        """Return a channel's history for `day` (default: today).

        If `channel` is None, the top-ranked channel for `metric` is used.
        """
        if channel is None:
            selected_channel = (
                self.scores.boards(Boards.of(metric, size=1)).select("channel").scalar()
            )
        else:
            selected_channel = F.lit(channel)
        history_df = self.history.read([utc_date_key(day)]).where(
            F.col("channel") == selected_channel
        )
        return with_window_end(history_df)

    def _settle_windows(self, size_s: int | None, slide_s: int | None) -> Windows:
        settings_path = f"{self.folder}/settings"
        saved_settings = folders.list_partition_values(
            self.spark, settings_path, "windows"
        )
        current = (
            Windows(*map(int, saved_settings[0].split("-")))
            if saved_settings
            else Windows()
        )
        requested = Windows(
            current.size_s if size_s is None else size_s,
            current.slide_s if slide_s is None else slide_s,
        )
        if requested != current:
            if saved_settings or self.history.dates():
                raise ValueError(
                    f"{self.folder} holds {current}, and cannot take {requested}"
                )
            folders.ensure(
                self.spark,
                f"{settings_path}/windows={requested.size_s}-{requested.slide_s}",
            )
        return requested
