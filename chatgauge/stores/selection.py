"""The channel and metric selected for the dashboard chart."""

from typing import NamedTuple

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from chatgauge.functions.metrics import METRICS
from chatgauge.stores.layout import SnapshotTable


class Selection(NamedTuple):
    """The channel and metric to chart. Defaults to the top-ranked channel for the metric."""

    channel: str | None = None
    metric: str = "activity"


class SelectionTable:
    """The user's latest selection, which persists across restarts and can change while jobs run."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._rows = SnapshotTable(spark, path, "channel STRING, metric STRING")

    def read(self, before: int | None = None) -> Selection | None:
        """Return the latest selection (below version `before`, if given), or None if none exists."""
        row = self._rows.read(before).first()
        return row and Selection(*row)

    def write(self, selection: Selection, version: int | None = None) -> None:
        """Write a selection as `version` (default: the next). Retrying a given version is a no-op."""
        if selection.metric not in METRICS:
            raise ValueError(f"choose a metric from {', '.join(METRICS)}")
        columns = (F.lit(value).cast("string") for value in selection)
        selection_df = (
            self._spark.range(1, numPartitions=1)
            .select(*columns)
            .toDF(*Selection._fields)
        )
        self._rows.write(selection_df, version)
