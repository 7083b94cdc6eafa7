"""Point-in-time responses for a log of dashboard requests."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatgauge.folders import materialize
from chatgauge.functions.time import HOUR_S, date_key, just_before, slot
from chatgauge.operators.boards import Boards, rank_over_time, build_score_spans
from chatgauge.operators.history import POINT_COLUMNS, resolve_history
from chatgauge.operators.keyed import as_lookup
from chatgauge.operators.status import SLIDE_S
from chatgauge.operators.timeline import build_timeline, with_count_as_of

REQUESTS_PER_SHARD = 256


def get_history_requests(requests: DataFrame) -> DataFrame:
    """Return the `history` requests, defaulting a missing `date_key` to the request date."""
    return requests.where(F.col("kind") == "history").select(
        "request_id",
        "ts",
        "channel",
        F.coalesce("date_key", date_key("ts")).alias("date_key"),
    )


def resolve_history_requests(
    requests: DataFrame, writes: DataFrame, requests_per_shard: int = REQUESTS_PER_SHARD
) -> DataFrame:
    """Return the data points for each `history` request as of its timestamp.

    Many dashboards watch the same channel, so the join is salted. Each channel-day's requests are
    hashed into shards in proportion to their count, and its points are replicated to every shard.
    """
    day_keys = ["channel", "date_key"]
    history_requests = get_history_requests(requests)
    num_shards = F.ceil(F.count("*") / requests_per_shard)
    shard_counts = as_lookup(
        history_requests.groupBy(*day_keys).agg(num_shards.alias("shards"))
    )
    sharded = history_requests.join(shard_counts, day_keys).withColumn(
        "shard", F.pmod(F.xxhash64("request_id"), "shards")
    )
    points = (
        resolve_history(writes)
        .join(shard_counts, day_keys)
        .withColumn("shard", F.explode(F.sequence(F.lit(0), F.col("shards") - 1)))
    )
    return (
        sharded.join(points, [*day_keys, "shard"])
        .where(F.col("window_end") <= F.col("ts"))
        .select("request_id", "channel", *POINT_COLUMNS)
    )


def resolve_board_requests(
    requests: DataFrame, writes: DataFrame, resets: DataFrame, boards: Boards = Boards()
) -> DataFrame:
    """Return the rankings for each leaderboard request as of its timestamp.

    An `era` is the period between resets, and a request sees only windows from its own era.
    Requests between the same two window ends share one computed leaderboard.
    """
    reset_timeline = materialize(
        build_timeline(resets.distinct(), "reset_ts", "era", F.lit(True))
    )
    board_requests = requests.where(F.col("kind").isin(*boards.skipped)).select(
        "request_id",
        "ts",
        F.col("kind").alias("metric"),
        slot("ts", SLIDE_S).alias("slot"),
    )
    board_requests = materialize(
        with_count_as_of(
            board_requests, F.col("ts"), reset_timeline, "reset_ts", "era", HOUR_S
        )
    )
    spans = build_score_spans(writes, SLIDE_S)
    # A reset exactly at a window's end clears it, so the window belongs to the previous era.
    spans = with_count_as_of(
        spans, just_before("window_end"), reset_timeline, "reset_ts", "era", HOUR_S
    )

    join_keys = ["slot", "era", "metric"]
    rankings = rank_over_time(
        spans,
        board_requests.select(*join_keys).distinct(),
        boards,
        ["era"],
        sparse=True,
    )
    responses = board_requests.join(as_lookup(rankings), join_keys)
    return responses.select("request_id", "metric", "place", "channel", "score")
