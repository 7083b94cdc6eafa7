"""Precomputed JSON documents for the dashboard, ready to be served by a web server."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatgauge import folders
from chatgauge.operators.documents import build_board_documents, build_history_documents
from chatgauge.stores.history import HistoryTable
from chatgauge.stores.layout import SnapshotTable
from chatgauge.stores.scores import ScoresTable

DOCUMENTS_SCHEMA = "kind STRING, name STRING, date_key STRING, document STRING"

_MAX_RETAINED_VERSIONS = 10


class DocumentTable:
    """One document per leaderboard, named after its metric, and one per channel and date.

    The leaderboards and each date are stored as separate snapshots, so readers always see complete
    documents and a refresh does not affect other dates.
    """

    def __init__(
        self, spark: SparkSession, path: str, history: HistoryTable, scores: ScoresTable
    ) -> None:
        self._spark = spark
        self._folder = path
        self._history = history
        self._scores = scores
        self._snapshots: dict[str, SnapshotTable] = {}

    def read(self) -> DataFrame:
        """Read the current documents. `kind` is 'history', or 'board' with an empty `date_key`."""
        dates = folders.list_partition_values(self._spark, self._folder, "day")
        names = ["boards", *(f"day={date}" for date in dates)]
        return reduce(
            lambda acc, df: acc.union(df), (self._of(name).read() for name in names)
        )

    def refresh(self, dates: Iterable[str] = ()) -> None:
        """Rebuild the leaderboard documents and the history documents for the given dates."""
        for date in dates:
            history_df = build_history_documents(self._history.read([date]))
            documents_df = history_df.select(
                F.lit("history"), "channel", "date_key", "document"
            )
            self._of(f"day={date}").write(
                documents_df.toDF("kind", "name", "date_key", "document")
            )
        boards_df = build_board_documents(self._scores.read())
        documents_df = boards_df.select(F.lit("board"), "metric", F.lit(""), "document")
        self._of("boards").write(
            documents_df.toDF("kind", "name", "date_key", "document")
        )

    def _of(self, name: str) -> SnapshotTable:
        if name not in self._snapshots:
            path = f"{self._folder}/{name}"
            self._snapshots[name] = SnapshotTable(
                self._spark, path, DOCUMENTS_SCHEMA, _MAX_RETAINED_VERSIONS
            )
        return self._snapshots[name]
