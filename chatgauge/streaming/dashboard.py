"""Precomputed dashboard content, refreshed on a timer alongside the streaming consumer."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chatgauge.functions.metrics import metric_value
from chatgauge.functions.time import (
    MICROS_PER_SECOND,
    timestamp_literal,
    micros_between,
    utc,
)
from chatgauge.operators.boards import Boards, rank
from chatgauge.stores.layout import SnapshotTable
from chatgauge.stores.selection import Selection
from chatgauge.stores.service import ServiceTables
from chatgauge.streaming.runner import ticking

REFRESH_INTERVAL = "5 seconds"
# One hour at the default refresh interval.
MAX_RETAINED_REFRESHES = 720

_REFRESHES_SCHEMA = (
    "refresh_id BIGINT, refreshed_at TIMESTAMP, data_through TIMESTAMP, staleness_s DOUBLE, "
    "panel STRING, metric STRING, place INT, channel STRING, window_end TIMESTAMP, value DOUBLE"
)


class DashboardFeed:
    """Materializes the four leaderboards and one channel's intraday series for direct reads.

    Data rows have `panel` set to 'board' or 'series'. Each refresh also has one 'selection' row
    with the channel and metric of the series, taken from the stored selection. If no channel is
    selected, it uses the top-ranked channel, or the previous channel if the leaderboard is empty.

    Each refresh records `data_through`, the later of the latest window end and the last reset, and
    `staleness_s`, its lag behind `now()`. The timer is independent of the consumer, so a stalled
    consumer shows up as increasing staleness. Only the last `kept` refreshes are retained.
    """

    def __init__(
        self,
        tables: ServiceTables,
        now: Callable[[], datetime] = utc,
        kept: int = MAX_RETAINED_REFRESHES,
    ) -> None:
        self._tables, self._now = tables, now
        self._refreshes = SnapshotTable(
            tables.spark, f"{tables.folder}/refreshes", _REFRESHES_SCHEMA, kept
        )

    def recent_refreshes(self) -> DataFrame:
        """Return the content and staleness of all retained refreshes."""
        return self._refreshes.read_all()

    def latest(self) -> DataFrame:
        """Return the latest refresh, which is always a complete snapshot."""
        return self._refreshes.read()

    def refresh(self) -> None:
        """Publish a snapshot from the current tables, even if they are empty."""
        # The consumer writes scores after history, so history is at least as fresh as these scores.
        scores = self._tables.scores.read()
        now = utc(self._now())
        channel, metric = self._tables.selection.read() or Selection()
        channel = self._default_channel(scores, metric) if channel is None else channel
        data_through = F.greatest(
            scores.select(F.max("window_end")).scalar(),
            self._tables.scores.last_reset(),
        )
        value = metric_value(metric, self._tables.windows.size_s).alias("value")
        series = self._tables.charted(channel, metric, now).select(
            "channel", "window_end", value
        )
        selection = self._tables.spark.range(1, numPartitions=1).select(
            F.lit("selection").alias("panel"),
            F.lit(channel).cast("string").alias("channel"),
        )
        chart_rows = (
            series.where(F.col("window_end") <= data_through)
            .withColumn("panel", F.lit("series"))
            .unionByName(selection, allowMissingColumns=True)
            .withColumn("metric", F.lit(metric))
        )
        boards = rank(scores).withColumn("panel", F.lit("board"))
        boards = boards.withColumnRenamed("score", "value")
        refresh_id = (self._refreshes.version() or 0) + 1
        metadata_cols = {
            "refresh_id": F.lit(refresh_id).cast("long"),
            "refreshed_at": timestamp_literal(now),
            "data_through": data_through,
            "staleness_s": micros_between(data_through, timestamp_literal(now))
            / MICROS_PER_SECOND,
        }
        content = boards.unionByName(chart_rows, allowMissingColumns=True)
        self._refreshes.write(content.withColumns(metadata_cols), refresh_id)

    @contextmanager
    def refreshing(self, every: str = REFRESH_INTERVAL) -> Iterator[StreamingQuery]:
        """Refresh at each interval while the context is active, and once more on normal exit."""
        with ticking(self._tables.spark, self.refresh, every) as timer:
            yield timer
        self.refresh()

    def _default_channel(self, scores: DataFrame, metric: str) -> str | None:
        leader = rank(scores, Boards.of(metric, size=1)).first()
        default_row = leader or self.latest().where("panel = 'selection'").first()
        return default_row and default_row.channel
