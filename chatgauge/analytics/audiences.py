"""Cross-channel audience analytics. A channel's audience is every user who has posted in it."""

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatgauge.analytics.channels import sessionize_broadcasts, join_to_broadcasts
from chatgauge.folders import materialize
from chatgauge.functions.time import MINUTE_S
from chatgauge.operators.envelope import from_known_users
from chatgauge.operators.graph import connected_components, page_rank
from chatgauge.operators.keyed import as_lookup, top, with_total
from chatgauge.operators.ordered import with_adjacent_events
from chatgauge.operators.overlap import (
    audience_sizes,
    find_spanning_links,
    count_shared_users,
)

MIN_SHARED = 5
MOVE_WITHIN_S = 10 * MINUTE_S


def _distinct_channel_users(messages: DataFrame) -> DataFrame:
    return materialize(
        from_known_users(messages).select("channel", "user_name").distinct()
    )


def overlap(messages: DataFrame, min_shared: int = MIN_SHARED) -> DataFrame:
    """Return channel pairs that share at least `min_shared` users, with their Jaccard index."""
    memberships = _distinct_channel_users(messages)
    pairs = count_shared_users(memberships, min_shared)
    sizes = as_lookup(audience_sizes(memberships))
    jaccard = F.col("shared") / (
        F.col("audience_a") + F.col("audience_b") - F.col("shared")
    )
    return (
        pairs.join(sizes.toDF("channel_a", "audience_a"), "channel_a")
        .join(sizes.toDF("channel_b", "audience_b"), "channel_b")
        .select(*pairs.columns, "audience_a", "audience_b", jaccard.alias("jaccard"))
    )


def find_channel_communities(
    messages: DataFrame, min_shared: int = MIN_SHARED, inverse_min_jaccard: int = 10
) -> DataFrame:
    """Group channels into connected components, each labelled with its minimum channel name.

    Two channels have an edge if they share at least `min_shared` users and their Jaccard index is
    at least `1 / inverse_min_jaccard`.
    """
    memberships = _distinct_channel_users(messages)
    edges = find_spanning_links(memberships, min_shared, inverse_min_jaccard)
    components = connected_components(edges, "channel_a", "channel_b").toDF(
        "channel", "root"
    )
    communities = (
        memberships.select("channel")
        .distinct()
        .join(components, "channel", "left")
        .select("channel", F.coalesce("root", "channel").alias("community"))
    )
    return with_total(communities, communities, ["community"], F.count("*")).select(
        "channel", "community", F.col("total").alias("community_size")
    )


def moves(messages: DataFrame, within_s: int = MOVE_WITHIN_S) -> DataFrame:
    """Return user transitions from a `source` channel to a different `target` channel.

    A transition is two consecutive messages from one user, at most `within_s` seconds apart.
    """
    user_messages = from_known_users(messages).select(
        "user_name", "channel", "ts", "seq"
    )
    return (
        with_adjacent_events(user_messages, ["user_name"], ["channel"], within_s)
        .select(
            F.col("previous.channel").alias("source"),
            F.col("previous.ts").alias("left_at"),
            F.col("channel").alias("target"),
            F.col("ts").alias("arrived_at"),
        )
        .where(F.col("source") != F.col("target"))
    )


def compute_audience_migration(
    messages: DataFrame, entries: DataFrame, size: int = 3
) -> DataFrame:
    """Return the top channels that each broadcast's chatters moved to when it ended.

    A transition counts if it starts during the broadcast and completes at or after its end.
    """
    transitions = moves(messages).withColumnRenamed("source", "channel")
    broadcast_keys = ["channel", "ended_at"]
    counts = (
        join_to_broadcasts(
            transitions, "left_at", materialize(sessionize_broadcasts(entries))
        )
        .where(F.col("arrived_at") >= F.col("ended_at"))
        .groupBy(*broadcast_keys, "target")
        .agg(F.count("*").alias("chatters"))
    )
    top_targets = top(counts, broadcast_keys, ["chatters", "target"], size)
    share = F.col("chatters") / F.col("total")
    return with_total(top_targets, counts, broadcast_keys, F.sum("chatters")).select(
        *broadcast_keys, "place", "target", "chatters", share.alias("share")
    )


def influence(
    messages: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Score channels by PageRank over the graph of chatter transitions."""
    transition_counts = materialize(
        moves(messages).groupBy("source", "target").agg(F.count("*").alias("moves"))
    )
    outgoing = transition_counts.groupBy("source").agg(
        F.sum("moves").alias("moves_out")
    )
    incoming = transition_counts.groupBy("target").agg(F.sum("moves").alias("moves_in"))
    share = F.col("moves") / F.col("moves_out")
    edges = transition_counts.join(as_lookup(outgoing), "source").withColumn(
        "share", share
    )
    nodes = materialize(
        from_known_users(messages).select("channel").distinct().toDF("node")
    )
    return (
        page_rank(nodes, edges, iterations, damping)
        .toDF("channel", "influence")
        .join(incoming.withColumnRenamed("target", "channel"), "channel", "left")
        .join(outgoing.withColumnRenamed("source", "channel"), "channel", "left")
        .fillna(0, ["moves_in", "moves_out"])
        .select("channel", "moves_in", "moves_out", "influence")
    )


def select_channels_for_max_reach(messages: DataFrame, size: int = 10) -> DataFrame:
    """Select up to `size` channels by greedy maximum coverage of distinct users.

    Each iteration runs one distributed count and collects a single row to the driver. It scans
    only the memberships of users not covered by the channels already selected.
    """
    memberships = uncovered = _distinct_channel_users(messages)
    selected, gains = [], []
    while len(selected) < size:
        if selected:
            covered = uncovered.where(F.col("channel") == selected[-1])
            uncovered = materialize(uncovered.join(covered, "user_name", "left_anti"))
        best = (
            audience_sizes(uncovered)
            .orderBy(F.desc("audience"), F.desc("channel"))
            .first()
        )
        if best is None:
            break
        selected.append(best.channel)
        gains.append(best.audience)
    rank = F.array_position(
        F.lit(selected).cast("array<string>"), F.col("channel")
    ).cast("int")
    return audience_sizes(memberships.where(F.col("channel").isin(selected))).select(
        rank.alias("place"),
        "channel",
        "audience",
        F.element_at(F.lit(gains).cast("array<bigint>"), rank).alias("added"),
        F.element_at(F.lit(list(accumulate(gains))).cast("array<bigint>"), rank).alias(
            "reached"
        ),
    )
