"""Data quality reports on missing, late, malformed and inconsistent data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatgauge.folders import materialize
from chatgauge.functions.metrics import WINDOW_S
from chatgauge.functions.time import (
    MICROS_PER_SECOND,
    MINUTE_S,
    date_key,
    day_key,
    epoch_day,
    floor_div,
    from_history_key,
    micros_between,
    plus_seconds,
    slot,
    floor_timestamp,
)
from chatgauge.operators.directory import Directory, keep_last_listings
from chatgauge.operators.enrich import parse_channel_names, with_poll_number
from chatgauge.operators.envelope import (
    ALLOWED_DELAY_S,
    first_invalid_key,
    parse_records,
)
from chatgauge.operators.history import HISTORY_KEY, deduplicate_writes, with_window_end
from chatgauge.operators.keyed import as_lookup
from chatgauge.operators.ordered import runs
from chatgauge.operators.requests import get_history_requests
from chatgauge.operators.roster import (
    SWEEP_EVERY,
    best_positions,
    cycle_of,
    get_cycle_memberships,
)
from chatgauge.operators.status import window_counts, with_history_key

DELAYS_TO_COMPARE_S = (0, 1, 2, 5, 10, 30, 60, 300, 3_600)
ROSTER_SIZES_TO_COMPARE = (10, 50, 100, 250, 500, 1_000, 2_000)


def compute_topic_health(
    records: DataFrame, allowed_delay_s: int = ALLOWED_DELAY_S
) -> DataFrame:
    """Count unparseable, invalid, missing-timestamp and late records per arrival minute."""
    is_readable = F.col("is_readable")
    lag = F.when(
        is_readable, micros_between(F.coalesce("sent_ts", "arrival_ts"), "arrival_ts")
    )
    return (
        parse_records(records)
        .groupBy(floor_timestamp("arrival_ts", MINUTE_S).alias("minute_start"))
        .agg(
            F.count("*").alias("records"),
            F.count_if(~is_readable).alias("rejected"),
            F.count_if(is_readable & first_invalid_key().isNotNull()).alias(
                "fallbacks"
            ),
            F.count_if(is_readable & F.col("sent_ts").isNull()).alias("untimed"),
            F.count_if(lag > allowed_delay_s * MICROS_PER_SECOND).alias("late"),
            floor_div(F.max(lag), 1_000).alias("max_lag_ms"),
        )
    )


def summarize_fallback_causes(records: DataFrame) -> DataFrame:
    """Count records that fell back to the error row, by original channel and first invalid field."""
    return (
        parse_records(records)
        .withColumn("bad_field", first_invalid_key())
        .where(F.col("is_readable") & F.col("bad_field").isNotNull())
        .groupBy(F.col("channel").alias("claimed_channel"), "bad_field")
        .agg(
            F.count("*").alias("records"),
            F.min("arrival_ts").alias("first_arrival"),
            F.max("arrival_ts").alias("last_arrival"),
        )
    )


def _count_lines_by_poll(
    lines: DataFrame, polls: DataFrame, *extra_keys: Column
) -> DataFrame:
    """Count distinct `lines` by channel and the valid poll in effect at their timestamp."""
    distinct_lines = (
        parse_channel_names(lines).select("seq", "ts", "channel").distinct()
    )
    return (
        with_poll_number(distinct_lines, polls)
        .groupBy("poll_number", "channel", *extra_keys)
        .agg(F.count("*").alias("lines"))
    )


def summarize_line_outcomes(
    lines: DataFrame, directory: Directory, sweep_every: int = SWEEP_EVERY
) -> DataFrame:
    """Count each channel's lines: published, or dropped before it was followed or after eviction."""
    poll_number = F.col("poll_number")
    memberships = materialize(get_cycle_memberships(directory.entries, sweep_every))
    first_followed = memberships.groupBy("channel").agg(F.min("since").alias("debut"))
    is_followed = F.coalesce(F.col("since") <= poll_number, F.lit(False))
    was_followed = F.coalesce(F.col("debut") <= poll_number, F.lit(False))
    conditions = {
        "line_count": F.lit(True),
        "published": is_followed,
        "after_eviction": was_followed & ~is_followed,
        "not_yet_followed": ~was_followed,
    }
    counts = (
        F.sum(F.col("lines") * condition.cast("int")).alias(name)
        for name, condition in conditions.items()
    )
    return (
        _count_lines_by_poll(lines, directory.polls)
        .withColumn("cycle", cycle_of(poll_number, sweep_every))
        .join(memberships, ["channel", "cycle"], "left")
        .join(as_lookup(first_followed), "channel", "left")
        .groupBy("channel")
        .agg(*counts)
    )


def compute_roster_coverage(
    lines: DataFrame,
    directory: Directory,
    sizes: Sequence[int] = ROSTER_SIZES_TO_COMPARE,
    sweep_every: int = SWEEP_EVERY,
) -> DataFrame:
    """Count the daily lines that following the top N entries would publish, for each N in `sizes`."""
    line_counts = _count_lines_by_poll(
        lines, directory.polls, epoch_day("ts").alias("day")
    )
    positions = best_positions(directory.entries, sweep_every)
    covered_lines = (
        F.when(F.col("best_position") < size, F.col("lines")).otherwise(0)
        for size in sizes
    )
    counts_by_size = F.map_from_arrays(F.lit(list(sizes)), "caught")
    return (
        line_counts.join(positions, ["poll_number", "channel"], "left")
        .groupBy("day")
        .agg(
            F.sum("lines").alias("line_count"),
            F.array(*map(F.sum, covered_lines)).alias("caught"),
        )
        .select(
            day_key("day").alias("date_key"),
            F.explode(counts_by_size).alias("roster_size", "published"),
            "line_count",
        )
        .withColumn("published_share", F.col("published") / F.col("line_count"))
    )


def summarize_request_outcomes(requests: DataFrame, writes: DataFrame) -> DataFrame:
    """Count daily history requests by outcome: 'answered' or the first matching failure reason.

    A request is 'too_early' if it was made before its channel's first window of the requested day.
    """
    first_window_end = from_history_key(time=F.min("time_ms"))
    channel_days = materialize(
        writes.groupBy("channel", "date_key").agg(first_window_end.alias("opens_at"))
    )
    known_channels = as_lookup(
        channel_days.groupBy("channel").agg(F.lit(True).alias("is_known"))
    )
    lowercase_name = F.lower("channel").alias("folded")
    lowercase_channels = as_lookup(
        known_channels.groupBy(lowercase_name).agg(F.lit(True).alias("is_known_folded"))
    )
    outcome = (
        F.when(F.col("opens_at") <= F.col("ts"), "answered")
        .when(F.col("opens_at").isNotNull(), "too_early")
        .when(F.col("channel").isNull(), "no_channel")
        .when(~F.col("date_key").rlike(r"\A[0-9]{8}\z"), "malformed_date")
        .when(F.col("is_known"), "nothing_that_day")
        .when(F.col("is_known_folded"), "wrong_case")
        .otherwise("unknown_channel")
    )
    return (
        get_history_requests(requests)
        .select("*", lowercase_name)
        .join(channel_days, ["channel", "date_key"], "left")
        .join(known_channels, "channel", "left")
        .join(lowercase_channels, "folded", "left")
        .groupBy(date_key("ts").alias("asked_on"), outcome.alias("outcome"))
        .agg(F.count("*").alias("requests"))
    )


def reconcile_message_counts(writes: DataFrame, messages: DataFrame) -> DataFrame:
    """Reconcile stored message counts with counts from the archive, per channel and day."""
    stored = F.col("stored")
    archived = F.col("archived")
    stored_counts = deduplicate_writes(writes).withColumnRenamed(
        "message_count", "stored"
    )
    archived_counts = window_counts(messages).withColumnRenamed(
        "message_count", "archived"
    )
    return (
        stored_counts.join(with_history_key(archived_counts), list(HISTORY_KEY), "full")
        .groupBy("channel", "date_key")
        .agg(
            F.count_if(archived.isNull()).alias("stored_only"),
            F.count_if(stored.isNull()).alias("archive_only"),
            F.count_if(stored == archived).alias("agreeing"),
            F.count_if(stored != archived).alias("differing"),
            F.coalesce(F.sum(archived - stored), F.lit(0)).alias("count_gap"),
        )
    )


def find_inactive_listings(
    entries: DataFrame, messages: DataFrame, lookback_s: int = WINDOW_S
) -> DataFrame:
    """Count the daily polls that list each channel with no messages in the preceding `lookback_s`.

    Only polls within the time range of `messages` are evaluated. The lookback spans two buckets of
    `lookback_s`, so it is enough to check the last message of the previous bucket and the first
    message of the current one.
    """
    is_previous_bucket = F.col("slots_ago") == 1
    message_bounds = (
        messages.select(
            "channel", "ts", F.explode(F.array(F.lit(0), F.lit(1))).alias("slots_ago")
        )
        .groupBy("channel", (slot("ts", lookback_s) + F.col("slots_ago")).alias("slot"))
        .agg(
            F.max(F.when(is_previous_bucket, F.col("ts"))).alias("last_before"),
            F.min(F.when(~is_previous_bucket, F.col("ts"))).alias("first_within"),
        )
    )
    poll_ts = F.col("poll_ts")
    is_in_range = poll_ts.between(
        messages.select(F.min("ts")).scalar(), messages.select(F.max("ts")).scalar()
    )
    has_recent_message = (
        F.col("last_before") >= plus_seconds(poll_ts, -lookback_s)
    ) | (F.col("first_within") < poll_ts)
    is_inactive = ~F.coalesce(has_recent_message, F.lit(False))
    return (
        keep_last_listings(entries.where(is_in_range))
        .withColumn("slot", slot(poll_ts, lookback_s))
        .join(message_bounds, ["channel", "slot"], "left")
        .groupBy("channel", date_key(poll_ts).alias("date_key"))
        .agg(
            F.count("*").alias("polls"),
            F.count_if(is_inactive).alias("silent_polls"),
            F.max(F.when(is_inactive, F.col("viewers"))).alias("peak_silent_viewers"),
        )
    )


def compute_late_message_rates(
    messages: DataFrame, delays_s: Sequence[int] = DELAYS_TO_COMPARE_S
) -> DataFrame:
    """Compute the daily count and share of messages a streaming job would drop per allowed delay."""
    lag = micros_between("ts", "arrival_ts")
    late_counts = F.array(
        *(F.count_if(lag > delay_s * MICROS_PER_SECOND) for delay_s in delays_s)
    )
    counts_by_delay = F.map_from_arrays(F.lit(list(delays_s)), "late_counts")
    return (
        messages.groupBy(epoch_day("ts").alias("day"))
        .agg(F.count("*").alias("message_count"), late_counts.alias("late_counts"))
        .select(
            day_key("day").alias("date_key"),
            F.explode(counts_by_delay).alias("allowed_delay_s", "late"),
            "message_count",
        )
        .withColumn("late_share", F.col("late") / F.col("message_count"))
    )


def detect_outages(writes: DataFrame, messages: DataFrame) -> DataFrame:
    """Return intervals that have chat activity but no stored history window for any channel.

    An outage ends at the next stored window; `resumed_at` is null if it is still ongoing.
    """
    stored = with_window_end(writes.select("date_key", "time_ms").distinct())
    expected = (
        window_counts(messages)
        .groupBy("window_end")
        .agg(F.count("*").alias("channels"))
    )
    windows = expected.join(stored, "window_end", "full").withColumn(
        "lost", F.col("time_ms").isNull()
    )
    measures = {
        "missing_rows": (F.col("channels"), F.sum),
        "peak_channels": (F.col("channels"), F.max),
    }
    return (
        runs(windows, [], "window_end", measures, label="lost")
        .where("label")
        .select(
            F.col("first_ts").alias("first_end"),
            F.col("last_ts").alias("last_end"),
            F.col("next_ts").alias("resumed_at"),
            *measures,
        )
    )
