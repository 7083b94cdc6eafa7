"""Per-channel chatter analytics. Error rows and messages without a sender are excluded."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from chatgauge.functions.metrics import WINDOW_S
from chatgauge.functions.sketches import distinct_sketch
from chatgauge.functions.time import (
    MICROS_PER_SECOND,
    MINUTE_S,
    day_key,
    epoch_day,
    slot,
)
from chatgauge.operators.boards import BOARD_SIZE
from chatgauge.operators.envelope import from_known_users
from chatgauge.operators.keyed import prefilter, top, with_total
from chatgauge.operators.ordered import with_bounded_window_columns, sum_between

DAILY_SKETCHES_SCHEMA = (
    "channel STRING, game STRING, message_count BIGINT, users BINARY, date_key STRING"
)


def get_top_chatters(messages: DataFrame, size: int = BOARD_SIZE) -> DataFrame:
    """Return each channel's top users by message count, with their share of its messages."""
    counts = (
        from_known_users(messages)
        .groupBy("channel", "user_name")
        .agg(F.count("*").alias("message_count"))
    )
    top_users = top(counts, ["channel"], ["message_count", "user_name"], size)
    share = F.col("message_count") / F.col("total")
    return with_total(top_users, counts, ["channel"], F.sum("message_count")).select(
        "channel", "place", "user_name", "message_count", share.alias("share")
    )


def detect_flooders(
    messages: DataFrame, max_burst: int = 20, burst_s: int = WINDOW_S
) -> DataFrame:
    """Return users who sent more than `max_burst` messages to one channel within `burst_s`."""

    def build_burst_column(window_spec: WindowSpec) -> dict[str, Column]:
        return {
            "burst": sum_between(
                "sent", window_spec, 1 / MICROS_PER_SECOND - burst_s, 0
            )
        }

    sender_keys = ["user_name", "channel"]
    user_messages = from_known_users(messages)
    # A burst spans at most two `burst_s` buckets, so one of them holds at least half its messages.
    bucket_counts = user_messages.groupBy(*sender_keys, slot("ts", burst_s)).count()
    candidates = bucket_counts.where(2 * F.col("count") > max_burst).select(
        *sender_keys
    )
    counts_by_ts = (
        prefilter(user_messages, candidates)
        .groupBy(*sender_keys, "ts")
        .agg(F.count("*").alias("sent"))
    )
    peak = F.min(F.struct((-F.col("burst")).alias("shortfall"), "ts"))
    return (
        with_bounded_window_columns(
            counts_by_ts,
            sender_keys,
            "ts",
            build_burst_column,
            back_s=burst_s,
            block_s=5 * MINUTE_S,
        )
        .where(F.col("burst") > max_burst)
        .groupBy("channel", "user_name")
        .agg(
            F.max("burst").alias("peak_burst"),
            peak["ts"].alias("peak_ts"),
            F.sum("sent").alias("flood_messages"),
        )
    )


def retention(messages: DataFrame) -> DataFrame:
    """Compute new chatter counts and day-over-day retention per channel and day.

    Both window functions run on data already reduced to one row per partition key and day.
    """
    day = F.col("day")
    previous_active_day = F.col("last_visit")
    user_window = Window.partitionBy("user_name", "channel").orderBy(day)
    previous_day_window = (
        Window.partitionBy("channel").orderBy(day).rangeBetween(-1, -1)
    )
    return (
        from_known_users(messages)
        .select("channel", "user_name", epoch_day("ts").alias("day"))
        .distinct()
        .withColumn("last_visit", F.lag(day).over(user_window))
        .groupBy("channel", day)
        .agg(
            F.count("*").alias("chatters"),
            F.count_if(previous_active_day.isNull()).alias("new_chatters"),
            F.count_if(previous_active_day == day - 1).alias("retained_chatters"),
        )
        .select(
            "channel",
            day_key(day).alias("date_key"),
            "chatters",
            "new_chatters",
            "retained_chatters",
            (
                F.col("retained_chatters") / F.max("chatters").over(previous_day_window)
            ).alias("retention"),
        )
    )


def build_daily_sketches(messages: DataFrame) -> DataFrame:
    """Compute the message count and an HLL sketch of `users` per day, channel and game."""
    return (
        from_known_users(messages)
        .groupBy("channel", "game", epoch_day("ts").alias("day"))
        .agg(
            F.count("*").alias("message_count"),
            distinct_sketch("user_name").alias("users"),
        )
        .withColumn("date_key", day_key("day"))
        .drop("day")
    )


def estimate_reach(sketches: DataFrame) -> DataFrame:
    """Estimate distinct chatters per channel, game, day and overall from `build_daily_sketches`."""
    labels = {
        "channel": "channel",
        "game": "game",
        "day": "date_key",
        "all": F.lit("all"),
    }
    grains = F.map_from_arrays(F.lit(list(labels)), F.array(*labels.values()))
    return (
        sketches.select(
            "message_count", "users", F.explode(grains).alias("grain", "label")
        )
        .groupBy("grain", "label")
        .agg(
            F.sum("message_count").alias("message_count"),
            F.hll_sketch_estimate(F.hll_union_agg("users")).alias("chatters"),
        )
    )
