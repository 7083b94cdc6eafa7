"""Leaderboards. Each channel is ranked by its own latest window, regardless of that window's age."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatgauge.folders import materialize
from chatgauge.functions.metrics import METRICS, WINDOW_S, scores
from chatgauge.functions.time import (
    DAY_MS,
    MICROS_PER_SECOND,
    floor_div,
    from_history_key,
    slot,
)
from chatgauge.operators.history import resolve_history, with_window_end
from chatgauge.operators.keyed import latest, top, with_recency
from chatgauge.operators.ordered import with_adjacent_timestamps
from chatgauge.operators.spans import (
    split_into_blocks,
    repartition_blocks,
    prune_blocks,
    top_at_slots,
)
from chatgauge.operators.status import (
    SLIDE_S,
    Windows,
    get_latest_counts,
    get_latest_status,
)

BOARD_SIZE = 10
# Number of top ranks to skip per leaderboard. The error channel usually ranks first on engagement.
SKIPPED_LEADERS = {"viewers": 0, "activity": 0, "engagement": 1, "spam": 1}

_RANKING = ("score", "channel")


@dataclass(frozen=True)
class Boards:
    """Leaderboard configuration: the top ranks to skip per metric, and how many to show after them."""

    skipped: Mapping[str, int] = field(default_factory=SKIPPED_LEADERS.copy)
    size: int = BOARD_SIZE

    def __post_init__(self) -> None:
        if not self.skipped or not set(self.skipped) <= set(METRICS):
            raise ValueError(f"choose one or more metrics from {', '.join(METRICS)}")
        if self.size < 1 or min(self.skipped.values()) < 0:
            raise ValueError(
                "a board needs a place, and cannot skip fewer than no leaders"
            )

    @classmethod
    def of(
        cls, metric: str | None = None, size: int = BOARD_SIZE, skip: int | None = None
    ) -> "Boards":
        """Configure one metric's leaderboard, or all four. `skip` overrides the default rank offsets."""
        default_offsets = (
            {metric: SKIPPED_LEADERS.get(metric, 0)} if metric else SKIPPED_LEADERS
        )
        return cls(
            default_offsets if skip is None else dict.fromkeys(default_offsets, skip),
            size,
        )

    @property
    def depth(self) -> int:
        """The number of channels that must be ranked to fill every leaderboard."""
        return self.size + max(self.skipped.values())

    def each_metric(self) -> Column:
        """Return an expression that explodes into one `metric` row per leaderboard."""
        return F.explode(F.array(*map(F.lit, self.skipped))).alias("metric")


def latest_scores_from_status(status: DataFrame, window_s: int = WINDOW_S) -> DataFrame:
    """Compute each channel's four latest scores from status rows already deduplicated by window."""
    latest_status = latest(status, ["channel"], ["window_end"])
    return latest_status.select("channel", "window_end", *scores(window_s))


def scores_from_messages(
    messages: DataFrame, as_of: datetime | None = None, windows: Windows = Windows()
) -> DataFrame:
    """Compute each channel's four scores at `as_of` (default: now)."""
    latest_status = get_latest_status(messages, as_of, windows)
    return latest_status.select("channel", "window_end", *scores(windows.size_s))


def get_latest_writes(
    writes: DataFrame, keys: Sequence[str] = ("channel",)
) -> DataFrame:
    """Return the last write of each key's latest window, without deduplicating older windows."""
    string_columns = [name for name in ("date_key", "game") if name in writes.columns]
    packed = with_recency(writes, F.col("time_ms"), DAY_MS, "write_seq")
    candidates = latest(
        packed, [*keys, *string_columns, "seq_high"], ["recency"]
    ).select(*writes.columns)
    return with_window_end(
        latest(candidates, keys, ["date_key", "time_ms", "write_seq"])
    )


def scores_from_writes(writes: DataFrame) -> DataFrame:
    """Compute each channel's four latest scores from history writes."""
    return get_latest_writes(writes.drop("game")).select(
        "channel", "window_end", *scores()
    )


def _unpivot_metrics(scores_df: DataFrame, boards: Boards) -> DataFrame:
    id_columns = [name for name in scores_df.columns if not name.endswith("_score")]
    value_columns = [
        F.col(f"{metric}_score").alias(metric) for metric in boards.skipped
    ]
    return scores_df.unpivot(id_columns, value_columns, "metric", "score")


def _skip_top_ranks(ranked_df: DataFrame, boards: Boards) -> DataFrame:
    rank_offsets = F.map_from_arrays(
        F.lit(list(boards.skipped)), F.lit(list(boards.skipped.values()))
    )
    shifted_df = ranked_df.withColumn(
        "place", F.col("place") - rank_offsets[F.col("metric")]
    )
    return shifted_df.where(F.col("place").between(1, boards.size))


def rank(
    scores_df: DataFrame, boards: Boards = Boards(), within: Sequence[str] = ()
) -> DataFrame:
    """Rank channels by score, then name, both descending, separately for each `within` group."""
    ranked_df = top(
        _unpivot_metrics(scores_df, boards), [*within, "metric"], _RANKING, boards.depth
    )
    return _skip_top_ranks(ranked_df, boards).select(
        *within, "metric", "place", "channel", "score", "window_end"
    )


def most_active(
    messages: DataFrame,
    as_of: datetime | None = None,
    size: int = BOARD_SIZE,
    windows: Windows = Windows(),
) -> DataFrame:
    """Return the top channels by message count at `as_of` (default: now), directly from messages."""
    latest_counts = get_latest_counts(messages, as_of, windows)
    return top(latest_counts, [], ["message_count", "channel"], size).select(
        "place", "channel", "window_end", "message_count"
    )


def build_score_spans(writes: DataFrame, step_s: int) -> DataFrame:
    """Build validity intervals for each channel's scores, for snapshots every `step_s` seconds.

    Slot n is the timestamp n * `step_s`. A row is valid from `first_slot` up to `end_slot`.
    """
    first_slot = -floor_div(
        -F.unix_micros(from_history_key()), step_s * MICROS_PER_SECOND
    )
    if step_s > SLIDE_S:
        slotted_writes = writes.drop("game").withColumn("first_slot", first_slot)
        latest_writes = get_latest_writes(slotted_writes, ["first_slot", "channel"])
    else:
        latest_writes = resolve_history(writes).withColumn("first_slot", first_slot)
    snapshots = latest_writes.withColumn(
        "shown_at", F.timestamp_seconds(F.col("first_slot") * step_s)
    )
    return with_adjacent_timestamps(snapshots, ["channel"], "shown_at").select(
        "channel",
        "window_end",
        "first_slot",
        slot("next_ts", step_s).alias("end_slot"),
        *scores(),
    )


def rank_over_time(
    spans: DataFrame,
    query_slots: DataFrame,
    boards: Boards = Boards(),
    within: Sequence[str] = (),
    sparse: bool = False,
) -> DataFrame:
    """Build a leaderboard for each distinct (`slot`, `metric`, `within`) in `query_slots`.

    `spans` comes from `build_score_spans`. Set `sparse` if most slots are not in `query_slots`.
    """
    keys = [*within, "metric"]
    blocks = split_into_blocks(materialize(spans))
    if sparse:
        blocks = prune_blocks(blocks, query_slots, within)
    blocks = _unpivot_metrics(
        repartition_blocks(blocks, "channel", len(boards.skipped)), boards
    )
    if sparse:
        blocks = prune_blocks(blocks, query_slots, keys)
    ranked_df = top_at_slots(blocks, query_slots, keys, _RANKING, boards.depth)
    return _skip_top_ranks(ranked_df, boards)
