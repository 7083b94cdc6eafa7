"""Predict next-day retention of chatters."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatgauge.folders import materialize
from chatgauge.functions.time import DAY_MS, epoch_day, timestamp_literal, time_ms
from chatgauge.models.fitting import fit_log_odds, probability
from chatgauge.operators.envelope import from_known_users

_LOOKBACK_DAYS = 7
_HALF_HOUR_MS = 1_800_000
_FEATURES = (
    "volume",
    "presence",
    "idle",
    "usual_volume",
    "usual_presence",
    "regularity",
)


def _build_user_day_features(messages: DataFrame) -> DataFrame:
    """Build one row per user and day, with features as of end of day and the `returned` label.

    Rolling features are averaged over the days that the archive covers, so early days are
    comparable with later ones.
    """
    user_messages = from_known_users(messages)
    half_hour = F.floor(time_ms("ts") / _HALF_HOUR_MS).cast("int")
    half_hour_bit = F.call_function("shiftleft", F.lit(1).cast("long"), half_hour)
    day = F.col("day")
    user_window = Window.partitionBy("user_name").orderBy(day)
    lookback_window = user_window.rangeBetween(1 - _LOOKBACK_DAYS, 0)
    covered_days = F.least(day - F.col("first_day") + 1, F.lit(_LOOKBACK_DAYS))
    return (
        user_messages.groupBy("user_name", epoch_day("ts").alias("day"))
        .agg(
            F.count("*").alias("message_count"),
            F.bit_count(F.bit_or(half_hour_bit)).alias("half_hours"),
            F.max(time_ms("ts")).alias("last_ms"),
        )
        .withColumn("first_day", user_messages.select(epoch_day(F.min("ts"))).scalar())
        .select(
            "user_name",
            day,
            "message_count",
            F.lead(day).over(user_window).eqNullSafe(day + 1).alias("returned"),
            F.log("message_count").alias("volume"),
            F.log("half_hours").alias("presence"),
            F.log1p((DAY_MS - F.col("last_ms")) / 60_000).alias("idle"),
            F.log(F.sum("message_count").over(lookback_window) / covered_days).alias(
                "usual_volume"
            ),
            F.log(F.sum("half_hours").over(lookback_window) / covered_days).alias(
                "usual_presence"
            ),
            (F.count("*").over(lookback_window) / covered_days).alias("regularity"),
        )
    )


def predict_returns(messages: DataFrame, day: datetime) -> DataFrame:
    """Return the next-day return `probability` and actual outcome for each chatter of a UTC day.

    The logistic regression is trained on earlier days, whose labels are known by the end of `day`.
    """
    user_days = materialize(_build_user_day_features(messages))
    target_day = epoch_day(timestamp_literal(day))
    log_odds = fit_log_odds(
        user_days.where(F.col("day") < target_day), _FEATURES, "returned"
    )
    return user_days.where(F.col("day") == target_day).select(
        "user_name",
        "message_count",
        "returned",
        probability(log_odds).alias("probability"),
    )
