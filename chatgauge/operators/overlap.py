"""Exact set-similarity joins between channels, based on their shared users.

A naive self-join on user is quadratic in the number of channels for a bot that posts everywhere.
This module uses prefix filtering instead (Chaudhuri et al., "A Primitive Operator for Similarity
Joins in Data Cleaning", 2006). Users are ordered by degree (`spread`), the number of channels they
appear in. A channel's k - 1 highest-degree users form its suffix and the rest form its prefix. Two
channels with k users in common must share a prefix user, so suffix users generate no candidate
pairs and are only looked up during verification.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatgauge.folders import materialize
from chatgauge.operators.keyed import as_lookup, top

CHANNELS_PER_TILE = 256
# Users in more channels than this are treated as high-degree.
MAX_ORDINARY_SPREAD = 256

_USER_ORDER = ("spread", "user_name")
_PAIR = ("channel_a", "channel_b")


def count_shared_users(
    memberships: DataFrame, min_shared: int, channels_per_tile: int = CHANNELS_PER_TILE
) -> DataFrame:
    """Count shared users for channel pairs with at least `min_shared` in common.

    Expects distinct (`channel`, `user_name`) rows. Returns `channel_a`, `channel_b` and the `shared`
    user count, with `channel_a` < `channel_b`.
    """
    multi_channel = _multi_channel_memberships(memberships)
    cutoffs = materialize(_overlap_prefix_cutoffs(multi_channel, min_shared))
    prefixes = multi_channel.join(cutoffs, "channel").where(
        F.struct(*_USER_ORDER) <= F.col("cut")
    )
    prefixes = prefixes.select(*multi_channel.columns)
    candidates = (
        _meetings(prefixes, prefixes, channels_per_tile)
        .where(F.col("channel_a") < F.col("channel_b"))
        .groupBy(*_PAIR)
        .agg(F.count("*").alias("in_prefixes"))
    )
    return _add_suffix_overlap(candidates, cutoffs, multi_channel).where(
        F.col("shared") >= min_shared
    )


def _multi_channel_memberships(memberships: DataFrame) -> DataFrame:
    """Return memberships of users in multiple channels, with their channel count in `spread`."""
    degrees = memberships.groupBy("user_name").agg(F.count("*").alias("spread"))
    return materialize(
        memberships.join(as_lookup(degrees.where("spread > 1")), "user_name")
    )


def _overlap_prefix_cutoffs(memberships: DataFrame, min_shared: int) -> DataFrame:
    """Return the last prefix user (`cut`) and suffix (`set_aside`) of channels with enough users."""
    is_cutoff = F.col("place") == min_shared
    return (
        top(memberships, ["channel"], _USER_ORDER, min_shared)
        .groupBy("channel")
        .agg(
            F.max(F.when(is_cutoff, F.struct(*_USER_ORDER))).alias("cut"),
            F.collect_list(F.when(~is_cutoff, F.col("user_name"))).alias("set_aside"),
        )
        .where(F.col("cut").isNotNull())
    )


def _meetings(ones: DataFrame, others: DataFrame, channels_per_tile: int) -> DataFrame:
    """Join two sets of prefixes on user, suffixing their column names with `_a` and `_b`.

    High-degree users are split across multiple tiles to limit skew.
    """
    num_tiles = F.ceil(F.col("spread") / channels_per_tile)

    def assign_tiles(
        prefixes: DataFrame, col_suffix: str, hashed_axis: str, replicated_axis: str
    ) -> DataFrame:
        return prefixes.select(
            "user_name",
            *(
                F.col(name).alias(name + col_suffix)
                for name in prefixes.drop(*_USER_ORDER).columns
            ),
            F.pmod(F.xxhash64("channel"), num_tiles).alias(hashed_axis),
            F.explode(F.sequence(F.lit(0), num_tiles - 1)).alias(replicated_axis),
        )

    left = assign_tiles(ones, "_a", "row", "column")
    right = assign_tiles(others, "_b", "column", "row")
    join_keys = ["user_name", "row", "column"]
    return left.join(right.hint("merge"), join_keys).drop(*join_keys)


def _add_suffix_overlap(
    candidates: DataFrame, cutoffs: DataFrame, memberships: DataFrame
) -> DataFrame:
    """Add the suffix overlap to each pair's prefix overlap to get its exact `shared` count.

    Any uncounted shared users are in the suffix of the channel with the earlier cutoff. Many
    channels have the same suffix, so each distinct (suffix, other channel) is looked up only once.
    """
    a_has_earlier_cutoff = F.col("cut_a") <= F.col("cut_b")
    suffix_users = F.when(a_has_earlier_cutoff, F.col("set_aside_a")).otherwise(
        F.col("set_aside_b")
    )
    other_channel = F.when(a_has_earlier_cutoff, F.col("channel_b")).otherwise(
        F.col("channel_a")
    )
    pairs = materialize(
        candidates.join(cutoffs.toDF("channel_a", "cut_a", "set_aside_a"), "channel_a")
        .join(cutoffs.toDF("channel_b", "cut_b", "set_aside_b"), "channel_b")
        .select(
            *candidates.columns,
            suffix_users.alias("set_aside"),
            other_channel.alias("channel"),
        )
    )
    lookup_keys = ["set_aside", "channel"]
    suffix_counts = (
        pairs.select(*lookup_keys)
        .distinct()
        .withColumn("user_name", F.explode("set_aside"))
        .join(memberships, ["channel", "user_name"])
        .groupBy(*lookup_keys)
        .agg(F.count("*").alias("beyond_prefixes"))
    )
    shared = F.col("in_prefixes") + F.coalesce("beyond_prefixes", F.lit(0))
    return pairs.join(as_lookup(suffix_counts), lookup_keys, "left").select(
        *_PAIR, shared.alias("shared")
    )


def audience_sizes(memberships: DataFrame) -> DataFrame:
    """Return the user count of each `channel` as `audience`."""
    return memberships.groupBy("channel").agg(F.count("*").alias("audience"))


def _jaccard_prefix_cutoffs(
    sizes: DataFrame,
    memberships: DataFrame,
    min_shared: int,
    inverse_threshold: int,
    is_eligible: Column,
) -> DataFrame:
    """Return each channel's `audience` and its prefix cutoffs `as_smaller` and `as_larger` in a pair.

    A prefix holds users with degree up to `cut`. The suffix size, `set_aside`, is less than the
    required overlap. The smaller channel must share nearly twice as large a fraction of its audience.
    """
    audience = F.col("audience")
    cumulative_users = F.col("so_far")
    degree_desc_window = Window.partitionBy("channel").orderBy(F.desc("spread"))

    def find_cutoff(meets_threshold: Column) -> Column:
        cutoff = F.struct(
            F.col("spread").alias("cut"),
            (cumulative_users - F.col("count")).alias("set_aside"),
        )
        return F.max(
            F.when(
                meets_threshold & (cumulative_users >= min_shared) & is_eligible, cutoff
            )
        )

    return (
        memberships.groupBy("channel", "spread")
        .count()
        .withColumn("so_far", F.sum("count").over(degree_desc_window))
        .join(sizes, "channel")
        .groupBy("channel", "audience")
        .agg(
            find_cutoff(
                cumulative_users * (inverse_threshold + 1) >= 2 * audience
            ).alias("as_smaller"),
            find_cutoff(cumulative_users * inverse_threshold >= audience).alias(
                "as_larger"
            ),
        )
    )


def _similarity_margin(
    shared: Column, audience_sum: Column, inverse_threshold: int
) -> Column:
    """Return how many unshared users a pair could gain and still meet the Jaccard threshold."""
    return shared * (inverse_threshold + 1) - audience_sum


def _find_similar_pairs(
    sizes: DataFrame,
    memberships: DataFrame,
    min_shared: int,
    inverse_threshold: int,
    channels_per_tile: int = CHANNELS_PER_TILE,
    max_spread: float = math.inf,
) -> DataFrame:
    """Find similar pairs sharing a user of degree <= `max_spread`, with their margin in `slack`."""
    is_eligible = F.col("spread") <= max_spread
    cutoffs = materialize(
        _jaccard_prefix_cutoffs(
            sizes, memberships, min_shared, inverse_threshold, is_eligible
        )
    )
    with_cutoffs = memberships.join(cutoffs, "channel")
    degree = F.col("spread")
    smaller_prefixes, larger_prefixes = (
        with_cutoffs.select(*memberships.columns, "audience", f"{role}.*").where(
            degree <= F.col("cut")
        )
        for role in ("as_smaller", "as_larger")
    )
    suffixes = with_cutoffs.where(degree > F.least("as_smaller.cut", "as_larger.cut"))

    def meets_thresholds(suffix_overlap: Column) -> Column:
        shared = F.col("in_prefixes") + suffix_overlap
        return (shared >= min_shared) & (
            _similarity_margin(shared, F.col("audiences"), inverse_threshold) >= 0
        )

    def orient_pair(side: str, other_side: str) -> Column:
        fields = (
            F.col(name + side).alias(name) for name in ("cut", "set_aside", "channel")
        )
        return F.struct(*fields, F.col(f"channel{other_side}").alias("other"))

    candidates = (
        _meetings(smaller_prefixes, larger_prefixes, channels_per_tile)
        .where(
            F.struct("audience_a", "channel_a") < F.struct("audience_b", "channel_b")
        )
        .where(F.col("audience_a") * inverse_threshold >= F.col("audience_b"))
        .groupBy(
            F.least(orient_pair("_a", "_b"), orient_pair("_b", "_a")).alias("pair"),
            (F.col("audience_a") + F.col("audience_b")).alias("audiences"),
        )
        .agg(F.count("*").alias("in_prefixes"))
        .where(meets_thresholds(F.col("pair.set_aside")))
    )
    is_suffix_user = (F.col("channel") == F.col("pair.channel")) & (
        degree > F.col("pair.cut")
    )
    margin = _similarity_margin(
        F.col("in_prefixes") + F.col("beyond_prefixes"),
        F.col("audiences"),
        inverse_threshold,
    )
    return (
        candidates.join(suffixes, is_suffix_user, "left")
        .select(*candidates.columns, F.col("pair.other").alias("channel"), "user_name")
        .join(memberships, ["channel", "user_name"], "left")
        .groupBy(*candidates.columns)
        .agg(F.count("spread").alias("beyond_prefixes"))
        .where(meets_thresholds(F.col("beyond_prefixes")))
        .select("pair.channel", "pair.other", margin)
        .toDF(*_PAIR, "slack")
    )


def find_similar_channels(
    memberships: DataFrame,
    min_shared: int,
    inverse_threshold: int,
    channels_per_tile: int = CHANNELS_PER_TILE,
) -> DataFrame:
    """Find pairs (`channel_a`, `channel_b`) with Jaccard similarity >= 1 / `inverse_threshold`.

    Pairs must also share at least `min_shared` users. Larger channels have longer suffixes, so bots
    generate candidates only among channels where they are a significant part of the audience. Pairs
    that differ too much in size, or would miss the thresholds even if all suffix users matched, are
    pruned before the suffix lookup.
    """
    sizes = audience_sizes(memberships)
    multi_channel = _multi_channel_memberships(memberships)
    return _find_similar_pairs(
        sizes, multi_channel, min_shared, inverse_threshold, channels_per_tile
    ).select(*_PAIR)


def _find_representatives(
    sizes: DataFrame, high_degree: DataFrame, min_shared: int, inverse_threshold: int
) -> DataFrame:
    """Find channels that high-degree users alone could link, counting those users in `widespread`.

    Channels are grouped by a 128-bit fingerprint of their high-degree users. The smallest channel
    in each group is its representative (`leader`).
    """
    hashes = (F.bit_xor(F.xxhash64(F.lit(seed), "user_name")) for seed in range(2))
    fingerprints = (
        high_degree.groupBy("channel")
        .agg(F.count("*").alias("widespread"), F.struct(*hashes).alias("crowd"))
        .join(sizes, "channel")
        .where(F.col("widespread") >= min_shared)
        .where(F.col("widespread") * inverse_threshold >= F.col("audience"))
    )
    leaders = fingerprints.groupBy("crowd").agg(
        F.min(F.struct("audience", "channel")).alias("leader")
    )
    return materialize(fingerprints.join(as_lookup(leaders), "crowd").drop("crowd"))


def _high_degree_user_links(
    sizes: DataFrame, high_degree: DataFrame, min_shared: int, inverse_threshold: int
) -> DataFrame:
    """Return links connecting all channels that are similar through high-degree users alone.

    Any such match for a channel also matches its group's leader, so only leaders are paired. Other
    channels link to their leader if they could replace it in one of those pairs, or are similar to
    the leader itself.
    """
    members = _find_representatives(sizes, high_degree, min_shared, inverse_threshold)
    if members.isEmpty():
        return members.select("channel", "channel").toDF(*_PAIR)
    is_leader = F.col("channel") == F.col("leader.channel")
    leaders = members.where(is_leader).select("channel", "audience")
    leader_memberships = _multi_channel_memberships(
        high_degree.join(leaders, "channel", "left_semi")
    )
    pairs = materialize(
        _find_similar_pairs(leaders, leader_memberships, min_shared, inverse_threshold)
    )
    endpoints = pairs.select(F.explode(F.array(*_PAIR)).alias("end"), "slack")
    max_margins = endpoints.groupBy("end").agg(F.max("slack").alias("slack"))
    audience = F.col("audience")
    leader_audience = F.col("leader.audience")
    matches_leader = (
        _similarity_margin(
            F.col("widespread"), audience + leader_audience, inverse_threshold
        )
        >= 0
    )
    non_leaders = members.join(
        as_lookup(max_margins), F.col("leader.channel") == F.col("end"), "left"
    )
    non_leaders = non_leaders.where(
        ~is_leader & (matches_leader | (audience - leader_audience <= F.col("slack")))
    )
    return pairs.select(*_PAIR).union(non_leaders.select("leader.channel", "channel"))


def find_spanning_links(
    memberships: DataFrame,
    min_shared: int,
    inverse_threshold: int,
    max_spread: int = MAX_ORDINARY_SPREAD,
) -> DataFrame:
    """Find links (`channel_a`, `channel_b`) with the connected components of `find_similar_channels`.

    A few bots can make all small channels similar, and enumerating those pairs would be quadratic.
    Users in more than `max_spread` channels therefore link whole sets of channels at once. This
    limit affects performance but never the resulting components.
    """
    sizes = audience_sizes(memberships)
    multi_channel = _multi_channel_memberships(memberships)
    low_degree_pairs = _find_similar_pairs(
        sizes, multi_channel, min_shared, inverse_threshold, max_spread=max_spread
    )
    high_degree = multi_channel.where(F.col("spread") > max_spread).drop("spread")
    return low_degree_pairs.select(*_PAIR).union(
        _high_degree_user_links(sizes, high_degree, min_shared, inverse_threshold)
    )
