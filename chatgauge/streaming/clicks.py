"""Streaming chart updates driven by a dashboard user's clicks."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chatgauge.functions.metrics import METRICS
from chatgauge.functions.time import EPOCH, date_key
from chatgauge.operators.boards import Boards, rank, scores_from_writes
from chatgauge.operators.history import filter_as_of, with_window_end
from chatgauge.operators.ordered import forward_fill
from chatgauge.operators.series import get_chart_points_as_of, point_value
from chatgauge.stores.layout import PartitionedTable
from chatgauge.stores.selection import Selection, SelectionTable
from chatgauge.stores.service import ServiceTables
from chatgauge.streaming.runner import cached, start_foreach_batch

_CHARTS_SCHEMA = (
    "request_id BIGINT, metric STRING, channel STRING, window_end TIMESTAMP, point_value DOUBLE, "
    "date_key STRING"
)


class ClickChartPublisher:
    """Publishes a chart for each click in a time-ordered stream of read requests.

    A leaderboard request selects its metric, and a history request selects its channel. The initial
    selection is the activity of the most active channel as of the first click. The latest selection
    is also saved to the service tables, where the dashboard feed picks it up on its next refresh.
    """

    def __init__(self, tables: ServiceTables) -> None:
        self._tables = tables
        self._folder = f"{tables.folder}/clicks"
        self._selections = SelectionTable(tables.spark, f"{self._folder}/selections")
        self._charts = PartitionedTable(
            tables.spark, f"{self._folder}/charts", _CHARTS_SCHEMA, "date_key"
        )

    def start(self, requests: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start processing the request stream, resuming from the checkpoint."""
        return start_foreach_batch(
            requests, self._apply, f"{self._folder}/checkpoint", every
        )

    def read(self) -> DataFrame:
        """Return the chart points published for each click."""
        return self._charts.read().drop("date_key")

    def _apply(self, requests: DataFrame, batch_id: int) -> None:
        kind = F.col("kind")
        selection_cols = {
            "channel": F.when(kind == "history", F.col("channel")),
            "metric": F.when(kind.isin(*METRICS), kind),
        }
        clicks = requests.where(F.coalesce(*selection_cols.values()).isNotNull())
        first_micros, dates = clicks.agg(
            F.unix_micros(F.min("ts")), F.collect_set(date_key("ts"))
        ).first()
        if not dates:
            return
        first_click_ts = EPOCH + timedelta(microseconds=first_micros)
        previous_selection = self._selections.read(before=batch_id) or self._opening(
            first_click_ts
        )
        selections = forward_fill(
            clicks, [], ["ts", "request_id"], selection_cols
        ).select(
            "request_id",
            "ts",
            F.coalesce("channel", F.lit(previous_selection.channel)).alias("channel"),
            F.coalesce("metric", F.lit(previous_selection.metric)).alias("metric"),
        )
        with cached(selections):
            self._publish(selections, dates, batch_id)
            latest = selections.orderBy(F.desc("ts"), F.desc("request_id")).first()
        self._selections.write(Selection(latest.channel, latest.metric), batch_id)
        self._tables.selection.write(Selection(latest.channel, latest.metric))

    def _opening(self, as_of: datetime) -> Selection:
        scores = scores_from_writes(filter_as_of(self._tables.history.read(), as_of))
        leader = rank(scores, Boards.of(Selection().metric, size=1)).first()
        return Selection(leader and leader.channel)

    def _publish(self, selections: DataFrame, dates: list[str], batch_id: int) -> None:
        value = point_value(F.col("metric"), self._tables.windows.size_s).alias(
            "point_value"
        )
        points = get_chart_points_as_of(
            selections, with_window_end(self._tables.history.read(dates))
        )
        charts = points.select(
            "request_id", "metric", "channel", "window_end", value, "date_key"
        )
        self._charts.append(charts, lambda _: str(batch_id))
