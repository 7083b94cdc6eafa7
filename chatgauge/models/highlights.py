"""Highlight detection for broadcasts.

There are no ground-truth labels, so a subsequent spike in chatters serves as a proxy label. A
logistic regression predicts it from the activity, text and audience features of a ten-second slot.
Activity counts distinct users rather than messages, so spam from one user is not a highlight.
"""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from chatgauge.analytics.channels import sessionize_broadcasts, join_to_broadcasts
from chatgauge.folders import materialize
from chatgauge.functions.text import token_count
from chatgauge.functions.time import (
    MICROS_PER_SECOND,
    MINUTE_S,
    micros_between,
    plus_seconds,
    floor_timestamp,
)
from chatgauge.models.fitting import fit_log_odds, probability, surprise
from chatgauge.operators.envelope import from_known_users
from chatgauge.operators.keyed import top
from chatgauge.operators.ordered import (
    with_bounded_window_columns,
    range_between_seconds,
    sum_between,
)

SLOT_S = 10

_LABEL_WINDOW_S = 20
_REACTION_DELAY_S = 15
_CONTEXT_WINDOW_S = 5 * MINUTE_S
_MIN_DISTANCE_S = MINUTE_S
# Minimum z-score of the chatter count in the label window for a positive label.
_SPIKE_THRESHOLD = 2.0
# A slot is significant if it reaches the spike threshold and has at least this many chatters.
_MIN_CHATTERS = 3
_FEATURES = ("surprise", "echo", "shouting", "length", "audience", "audience_growth")


def _aggregate_slots(messages: DataFrame) -> DataFrame:
    """Aggregate activity, text and audience features per channel and slot, weighting users equally."""
    text = F.col("message")
    is_shouting = text.contains("!") | (
        (F.upper(text) == text) & (F.lower(text) != text)
    )
    return (
        from_known_users(messages)
        .groupBy("channel", floor_timestamp("ts", SLOT_S).alias("moment"), "user_name")
        .agg(
            F.count("*").alias("message_count"),
            F.min(F.xxhash64(text)).alias("text"),
            F.avg(is_shouting.cast("int")).alias("shouting"),
            F.avg(token_count(text)).alias("tokens"),
            F.max("viewers").alias("viewers"),
            F.max("delay").alias("delay"),
        )
        .groupBy("channel", "moment")
        .agg(
            F.sum("message_count").alias("message_count"),
            F.count("*").alias("chatters"),
            (1 - F.count_distinct("text") / F.count("*")).alias("echo"),
            F.avg("shouting").alias("shouting"),
            F.log1p(F.avg("tokens")).alias("length"),
            F.max("viewers").alias("viewers"),
            F.max("delay").alias("delay"),
        )
        .withColumn("audience", F.log1p(F.greatest("viewers", F.lit(0))))
    )


def _context_columns(order: WindowSpec) -> dict[str, Column]:
    """Build columns comparing a slot with a centred rolling baseline, clipped to the broadcast."""

    def context_sum(value: Column | str) -> Column:
        return sum_between(value, order, -_CONTEXT_WINDOW_S, _CONTEXT_WINDOW_S)

    covered_micros = micros_between(
        F.greatest(plus_seconds("moment", -_CONTEXT_WINDOW_S), "started_at"),
        F.least(plus_seconds("moment", _CONTEXT_WINDOW_S + SLOT_S), "ended_at"),
    )
    baseline = context_sum("chatters") * (SLOT_S * MICROS_PER_SECOND / covered_micros)
    chatters_after = sum_between("chatters", order, SLOT_S, _LABEL_WINDOW_S)
    return {
        "usual_chatters": baseline,
        "surprise": surprise(F.col("chatters"), baseline),
        "audience_growth": F.col("audience")
        - context_sum("audience") / context_sum(F.lit(1)),
        "stirred": surprise(chatters_after, baseline * _LABEL_WINDOW_S / SLOT_S)
        >= _SPIKE_THRESHOLD,
    }


def score_slots(messages: DataFrame, entries: DataFrame) -> DataFrame:
    """Score each broadcast slot that has messages. `odds` is the log-odds of the `stirred` label."""
    slots = join_to_broadcasts(
        _aggregate_slots(messages), "moment", sessionize_broadcasts(entries)
    )
    slot_features = materialize(
        with_bounded_window_columns(
            slots,
            ["channel", "started_at"],
            "moment",
            _context_columns,
            back_s=_CONTEXT_WINDOW_S,
            ahead_s=_CONTEXT_WINDOW_S,
        )
    )
    return slot_features.withColumn(
        "odds", fit_log_odds(slot_features, _FEATURES, "stirred")
    )


def find_highlights(
    messages: DataFrame, entries: DataFrame, per_broadcast: int = 5
) -> DataFrame:
    """Return each broadcast's top slots with above-baseline activity, more than a minute apart.

    The top slots of an uneventful broadcast are just noise, so `has_evidence` flags only those with
    a significant spike in chatters. The clip start is shifted back by the broadcast delay and the
    viewers' reaction time.
    """
    ranking_columns = ("odds", "surprise", "moment")

    def peak_columns(order: WindowSpec) -> dict[str, Column]:
        peak_window = range_between_seconds(order, -_MIN_DISTANCE_S, _MIN_DISTANCE_S)
        return {
            "is_peak": F.max(F.struct(*ranking_columns)).over(peak_window)["moment"]
            == F.col("moment")
        }

    candidates = with_bounded_window_columns(
        score_slots(messages, entries).where(F.col("surprise") > 0),
        ["channel", "started_at"],
        "moment",
        peak_columns,
        back_s=_MIN_DISTANCE_S,
        ahead_s=_MIN_DISTANCE_S,
    )
    video_ts = F.timestamp_seconds(
        F.unix_seconds("moment") - F.coalesce("delay", F.lit(0))
    )
    return top(
        candidates.where("is_peak"),
        ["channel", "started_at"],
        ranking_columns,
        per_broadcast,
    ).select(
        "channel",
        "started_at",
        "place",
        "moment",
        F.round(probability(F.col("odds")), 6).alias("excitement"),
        (
            (F.col("surprise") >= _SPIKE_THRESHOLD)
            & (F.col("chatters") >= _MIN_CHATTERS)
        ).alias("has_evidence"),
        "message_count",
        "chatters",
        "usual_chatters",
        "echo",
        "viewers",
        plus_seconds(video_ts, -_REACTION_DELAY_S).alias("clip_start"),
        plus_seconds(video_ts, SLOT_S + _LABEL_WINDOW_S).alias("clip_end"),
    )
