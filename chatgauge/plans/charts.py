"""Queries for the status history and the chart series derived from it."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatgauge.folders import create_scratch_dir
from chatgauge.functions.time import utc_date_key
from chatgauge.jobs.exports import export_history
from chatgauge.operators import series
from chatgauge.operators.boards import Boards
from chatgauge.operators.history import resolve_history
from chatgauge.operators.requests import resolve_history_requests
from chatgauge.plans.defaults import AS_OF, CHANNEL
from chatgauge.sources.tables import read_table
from chatgauge.stores.service import ServiceTables


def _read_history_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "status_history")


def channel_day(
    spark: SparkSession,
    data_dir: str,
    channel: str = CHANNEL,
    date_key: str | None = None,
    as_of: datetime = AS_OF,
    store: str | None = None,
) -> DataFrame:
    """Look up a channel's stored history for one day (default: the `as_of` date).

    This lookup backs every chart. It reads a single date partition and returns the points in time
    order; an unknown channel or date returns no rows. If the `store` of a running service is not
    given, that date is first loaded from the captured writes.
    """
    date_key = utc_date_key(as_of) if date_key is None else date_key
    history = ServiceTables(spark, store or create_scratch_dir(spark)).history
    if store is None:
        history.apply_writes(
            _read_history_writes(spark, data_dir).where(F.col("date_key") == date_key)
        )
    return history.channel_day(channel, date_key)


def answer_history_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the response to each logged history request.

    A response contains the windows for the requested channel and day that had closed by the request
    time. Arguments must match exactly, so a misspelled one returns no rows.
    """
    return resolve_history_requests(
        read_table(spark, data_dir, "read_requests"),
        _read_history_writes(spark, data_dir),
    )


def history_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export and return one JSON document per channel and day.

    Each document lists the day's points in time order so that past days can be served as static
    files. Documents are written one per line, partitioned by date.
    """
    return export_history(
        resolve_history(_read_history_writes(spark, data_dir)),
        f"{create_scratch_dir(spark)}/history",
    )


def metric_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the viewers, activity, engagement and spam series for each channel.

    Unlike the leaderboards, charts do not round engagement and spam down to whole numbers.
    """
    return series.build_metric_series(
        resolve_history(_read_history_writes(spark, data_dir))
    )


def trailing_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each channel-day's points for the last ten minutes, the last hour and the full day.

    These are the chart zoom levels. Ranges are relative to the day's latest point rather than the
    current time, and never extend into the previous day.
    """
    return series.expand_trailing_ranges(
        resolve_history(_read_history_writes(spark, data_dir))
    ).select(
        "range_name", "channel", "date_key", "window_end", "message_count", "viewers"
    )


def dashboard_view(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the default dashboard view: the most active channel's last ten minutes of activity.

    Only the `as_of` date is included, so the result is empty if the top channel has a stale score
    from an earlier day.
    """
    return series.get_default_chart(_read_history_writes(spark, data_dir), as_of)


def top_channel_series(
    spark: SparkSession,
    data_dir: str,
    metric: str = "activity",
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Return the current day's four series for the top channel by `metric` (default: activity).

    This lets a dashboard switch tabs without another request.
    """
    leader_history = series.get_board_channel_history(
        _read_history_writes(spark, data_dir), as_of, Boards.of(metric, size=1)
    )
    return series.build_metric_series(leader_history)


def board_channel_series(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the current day's series for each leaderboard entry, using that leaderboard's metric.

    This lets a dashboard chart any listed channel without another request.
    """
    value = series.point_value(F.col("metric"))
    return series.get_board_channel_history(
        _read_history_writes(spark, data_dir), as_of
    ).select("metric", "place", "channel", "window_end", value.alias("point_value"))


def series_downsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample the history to one point per channel and five-minute bucket.

    A day has more windows than a chart has pixels. Each point keeps the first, last, minimum and
    maximum viewer counts to preserve peaks.
    """
    return series.downsample(resolve_history(_read_history_writes(spark, data_dir)))


def series_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill short gaps in each channel's series with zero-message windows.

    The history has no rows for windows without messages, so a chart would interpolate across them.
    Gaps longer than five minutes are left unfilled because the channel was probably offline.
    """
    return series.fill_gaps(resolve_history(_read_history_writes(spark, data_dir)))


def smoothed_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each channel's exponentially weighted mean activity, with a one-minute half-life.

    Each value uses only the current and earlier windows. Missing windows are not treated as zeros.
    """
    return series.smooth(resolve_history(_read_history_writes(spark, data_dir)))
