"""Message length, word frequency and duplicate text reports. Text is compared byte for byte."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatgauge.functions.text import token_count, words
from chatgauge.functions.time import day_key, epoch_day, floor_div, slot
from chatgauge.operators.boards import BOARD_SIZE
from chatgauge.operators.envelope import from_known_users, exclude_error_channel
from chatgauge.operators.keyed import top, with_total
from chatgauge.operators.status import Windows

# Longer blocks replicate fewer messages across boundaries, but hold more duplicates of each text.
_WINDOW_LENGTHS_PER_BLOCK = 10


def compute_length_histogram(messages: DataFrame) -> DataFrame:
    """Compute each channel's distribution of tokens per message.

    The window functions run on data already aggregated to one row per channel and length.
    """
    channel_window = Window.partitionBy("channel")
    total = F.sum("message_count").over(channel_window)
    running_total = F.sum("message_count").over(channel_window.orderBy("tokens"))
    return (
        messages.groupBy("channel", token_count("message").alias("tokens"))
        .agg(F.count("*").alias("message_count"))
        .withColumns(
            {
                "share": F.col("message_count") / total,
                "cumulative_share": running_total / total,
            }
        )
    )


def get_top_words(messages: DataFrame, size: int = BOARD_SIZE) -> DataFrame:
    """Return each channel's most frequent words, with their occurrence and message counts."""
    # Sort each message's words to flag first occurrences and avoid a distinct count.
    is_first = ~F.col("word").eqNullSafe(F.get("words", F.col("index") - 1))
    counts = (
        exclude_error_channel(messages)
        .select("channel", F.sort_array(words("message")).alias("words"))
        .select("*", F.posexplode_outer("words").alias("index", "word"))
        .where(F.col("word").isNotNull())
        .groupBy("channel", "word")
        .agg(
            F.count("*").alias("occurrences"),
            F.count_if(is_first).alias("message_count"),
        )
    )
    return top(counts, ["channel"], ["occurrences", "word"], size).select(
        "channel", "place", "word", "occurrences", "message_count"
    )


def find_heavy_hitter_words(
    messages: DataFrame, inverse_min_share: int = 200
) -> DataFrame:
    """Return words making up at least `1 / inverse_min_share` of a day's words across all channels.

    Counts are exact. With partial aggregation, each task shuffles only one row per day and word.
    """
    counts = (
        exclude_error_channel(messages)
        .select(epoch_day("ts").alias("day"), "message")
        .select("day", F.explode(words("message")).alias("word"))
        .groupBy("day", "word")
        .agg(F.count("*").alias("occurrences"))
    )
    return (
        with_total(counts, counts, ["day"], F.sum("occurrences"))
        .where(F.col("occurrences") * inverse_min_share >= F.col("total"))
        .select(
            day_key("day").alias("date_key"),
            "word",
            "occurrences",
            F.col("total").alias("day_words"),
        )
    )


def detect_duplicate_message_bursts(
    messages: DataFrame, min_chatters: int = 5, windows: Windows = Windows()
) -> DataFrame:
    """Return texts sent by at least `min_chatters` users in a channel and window, with their share.

    Messages are shuffled once, by channel, text and block of windows; those near a block boundary
    are replicated to both blocks. Most texts are never repeated, so only those frequent enough in
    a block are exploded into windows, within the same task that aggregates them.
    """
    size_s, slide_s = windows.size_s, windows.slide_s
    windows_per_block = _WINDOW_LENGTHS_PER_BLOCK * math.ceil(size_s / slide_s)
    pane_start_s = F.col("pane") * windows.pane_s
    block_start = F.col("block") * windows_per_block
    first_window = floor_div(pane_start_s - size_s, slide_s) + 1
    last_window = floor_div(pane_start_s, slide_s)
    block_ids = F.sequence(
        floor_div(first_window, windows_per_block),
        floor_div(last_window, windows_per_block),
    )
    window_ids = F.sequence(
        F.greatest(first_window, block_start),
        F.least(last_window, block_start + windows_per_block - 1),
    )

    user_messages = from_known_users(messages).select(
        "channel", "user_name", "message", slot("ts", windows.pane_s).alias("pane")
    )
    partition_keys = ["channel", "message", "block"]
    # Leading with a hash lets the sort avoid most string comparisons.
    text_window = Window.partitionBy(F.xxhash64(*partition_keys), *partition_keys)
    bursts = (
        user_messages.withColumn("block", F.explode(block_ids))
        .repartition(*partition_keys)
        .withColumn("posted", F.count("*").over(text_window))
        .where(F.col("posted") >= min_chatters)
        .withColumn("window", F.explode(window_ids))
        .groupBy(*partition_keys, "window")
        .agg(
            F.count_distinct("user_name").alias("chatters"),
            F.count("*").alias("copies"),
        )
        .where(F.col("chatters") >= min_chatters)
    )
    windowed = user_messages.withColumn(
        "window", F.explode(F.sequence(first_window, last_window))
    )
    return with_total(bursts, windowed, ["channel", "window"], F.count("*")).select(
        "channel",
        F.timestamp_seconds(F.col("window") * slide_s + size_s).alias("window_end"),
        "message",
        "chatters",
        "copies",
        (F.col("copies") / F.col("total")).alias("share"),
    )
