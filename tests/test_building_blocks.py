"""Test the skew-resistant operators against naive reference implementations."""

import random
from itertools import combinations, groupby, pairwise

import pytest
from pyspark.sql import functions as F

from chatgauge import folders
from chatgauge.operators import graph, keyed, ordered, overlap, spans
from tests.build import timestamp_at, collect_sorted_rows, table


def generate_clustered_seconds(rng: random.Random, count: int) -> list[int]:
    """Return distinct second offsets clustered around several midnights, plus an isolated one."""
    days = [-40, -1, 0, 1, 3]
    seconds = {rng.choice(days) * 86_400 + rng.randint(-60, 60) for _ in range(count)}
    return sorted(seconds | {-20 * 86_400})


def test_adjacent_timestamps_are_found_across_multi_day_gaps(spark):
    times = [
        timestamp_at(second)
        for second in generate_clustered_seconds(random.Random(0), 60)
    ]
    df = table(
        spark,
        "key STRING, ts TIMESTAMP",
        [*(("a", t) for t in times), ("b", timestamp_at(1))],
    )
    expected = [
        ("a", *adjacent) for adjacent in zip(times, [None, *times], [*times[1:], None])
    ]
    actual = collect_sorted_rows(ordered.with_adjacent_timestamps(df, ["key"], "ts"))
    assert actual == [*expected, ("b", timestamp_at(1), None, None)]


@pytest.mark.parametrize(
    ("max_gap_s", "labels"), [(None, "x"), (None, "xxxxxxxy"), (8, "xxxy")]
)
def test_runs_continue_across_days(spark, max_gap_s, labels):
    rng = random.Random(1)
    points = [
        (second, rng.choice(labels)) for second in generate_clustered_seconds(rng, 80)
    ]
    runs = []
    for _, label_group in groupby(points, key=lambda point: point[1]):
        runs.append([])
        for point in label_group:
            if max_gap_s and runs[-1] and point[0] - runs[-1][-1][0] > max_gap_s:
                runs.append([])
            runs[-1].append(point)
    expected = [
        (
            timestamp_at(run[0][0]),
            timestamp_at(run[-1][0]),
            len(run),
            prev_run and prev_run[0][1],
            next_run and timestamp_at(next_run[0][0]),
        )
        for run, prev_run, next_run in zip(runs, [None, *runs], [*runs[1:], None])
    ]
    df = table(
        spark,
        "ts TIMESTAMP, kind STRING",
        [(timestamp_at(s), label) for s, label in points],
    )
    aggregations = {"size": (F.lit(1), F.sum)}
    result_df = ordered.runs(
        df, [], "ts", aggregations, label="kind", max_gap_s=max_gap_s
    )
    assert (
        collect_sorted_rows(
            result_df, "first_ts", "last_ts", "size", "previous_label", "next_ts"
        )
        == expected
    )


def test_adjacent_events_are_linked_across_range_partitions_with_tied_timestamps(
    spark, settings
):
    settings({"spark.sql.shuffle.partitions": 17, "spark.sql.adaptive.enabled": False})
    rng = random.Random(2)
    events = sorted(
        (rng.choice("aaabc"), rng.choice([0, rng.randint(-80, 80) / 2]), seq)
        for seq in range(250)
    )
    next_by_seq = {
        a[2]: b[2] for a, b in pairwise(events) if a[0] == b[0] and b[1] - a[1] <= 2
    }
    prev_by_seq = {later: earlier for earlier, later in next_by_seq.items()}
    rows = [(key, timestamp_at(second), seq) for key, second, seq in events]
    events_df = table(spark, "key STRING, ts TIMESTAMP, seq BIGINT", rows)
    linked_df = ordered.with_adjacent_events(events_df, ["key"], ["seq"], within_s=2)
    result_df = linked_df.select(
        "seq", F.col("previous.seq").alias("a"), F.col("next.seq").alias("b")
    )
    assert collect_sorted_rows(result_df) == [
        (seq, prev_by_seq.get(seq), next_by_seq.get(seq)) for seq in range(250)
    ]


@pytest.mark.parametrize(("first_s", "last_s"), [(-20, -5), (-7, 0), (1, 9), (-3, 3)])
def test_rolling_sums_have_inclusive_bounds_and_cross_block_boundaries(
    spark, first_s, last_s
):
    seconds = random.Random(5).sample(range(-60, 60), 50)
    df = table(spark, "ts TIMESTAMP, n BIGINT", [(timestamp_at(s), s) for s in seconds])

    def build_window_columns(window):
        return {"total": ordered.sum_between("n", window, first_s, last_s)}

    result_df = ordered.with_bounded_window_columns(
        df, [], "ts", build_window_columns, back_s=20, ahead_s=9, block_s=25
    )
    expected = [
        (s, sum(n for n in seconds if first_s <= n - s <= last_s))
        for s in sorted(seconds)
    ]
    assert collect_sorted_rows(result_df, "n", "total") == expected


def test_top_n_over_spans_matches_per_slot_ranking(spark):
    rng = random.Random(3)
    span_rows = []
    for score in range(300):
        start = rng.randint(-600, 600)
        length = rng.choice([1, 2, 15, 16, 17, 255, 256, 300]) if score > 5 else None
        span_rows.append((start, length and start + length, score))
    slots = [*range(-610, 920), 10**9]
    expected = []
    for slot in slots:
        active_scores = [
            s
            for start, end, s in span_rows
            if start <= slot and (end is None or slot < end)
        ]
        expected += [
            (slot, rank, s) for rank, s in enumerate(active_scores[::-1][:3], 1)
        ]
    blocks_df = spans.split_into_blocks(
        table(spark, "first_slot BIGINT, end_slot BIGINT, s INT", span_rows)
    )
    slots_df = table(spark, "slot BIGINT", [(slot,) for slot in slots])
    for input_df in (blocks_df, spans.prune_blocks(blocks_df, slots_df, [])):
        result_df = spans.top_at_slots(input_df, slots_df, [], ["s"], 3)
        assert collect_sorted_rows(result_df, "slot", "place", "s") == expected


def test_prefilter_is_skipped_when_keys_exceed_broadcast_limit(spark):
    df, keys_df = spark.range(10), spark.range(3)
    assert collect_sorted_rows(
        keyed.prefilter(df, keys_df, max_keys=3)
    ) == collect_sorted_rows(keys_df)
    assert collect_sorted_rows(
        keyed.prefilter(df, keys_df, max_keys=2)
    ) == collect_sorted_rows(df)


@pytest.mark.parametrize(("min_shared", "bots"), [(1, 0), (5, 4), (5, 7)])
def test_shared_user_counts_are_exact_with_bots_in_most_channels(
    spark, min_shared, bots
):
    rng = random.Random(bots)
    audiences = {
        f"c{n:02}": {f"user{rng.randrange(60)}" for _ in range(rng.randrange(12))}
        | {f"bot{b}" for b in range(bots) if rng.random() < 0.9}
        for n in range(30)
    }
    pair_counts = [
        (a, b, len(audiences[a] & audiences[b])) for a, b in combinations(audiences, 2)
    ]
    rows = [(channel, user) for channel, users in audiences.items() for user in users]
    memberships_df = table(spark, "channel STRING, user_name STRING", rows)
    result_df = overlap.count_shared_users(
        memberships_df, min_shared, channels_per_tile=4
    )
    assert collect_sorted_rows(result_df) == [
        pair for pair in pair_counts if pair[2] >= min_shared
    ]


@pytest.mark.parametrize(("min_shared", "one_in"), [(5, 10), (1, 3)])
def test_similar_channels_are_exact_for_audiences_of_any_size(
    spark, min_shared, one_in
):
    rng = random.Random(5)
    audiences = {
        f"c{n}": {f"u{int(rng.paretovariate(0.4)) + n % 4}" for _ in range(size)}
        for n, size in enumerate([6, 40, 400] * 20)
    }
    rows = [(channel, user) for channel, users in audiences.items() for user in users]
    memberships_df = table(spark, "channel STRING, user_name STRING", rows)
    result_df = overlap.find_similar_channels(
        memberships_df, min_shared, one_in, channels_per_tile=4
    )
    expected = [
        (a, b)
        for (a, users_a), (b, users_b) in combinations(sorted(audiences.items()), 2)
        if len(users_a & users_b) >= max(min_shared, len(users_a | users_b) / one_in)
    ]
    assert (
        sorted(tuple(sorted(pair)) for pair in collect_sorted_rows(result_df))
        == expected
        != []
    )


@pytest.mark.parametrize("channels_per_audience", [1, 2])
def test_bots_in_every_channel_generate_no_candidate_pairs(
    spark, monkeypatch, channels_per_audience
):
    candidate_counts = []
    generate_candidates = overlap._meetings

    def spy_on_candidates(*args):
        candidate_counts.append(generate_candidates(*args).count())
        return generate_candidates(*args)

    monkeypatch.setattr(overlap, "_meetings", spy_on_candidates)
    audience_user_expr = f"concat(id div {210 * channels_per_audience}, '-', id % 210)"
    memberships_df = spark.range(4_000 * 210).selectExpr(
        "string(id div 210) AS channel",
        f"if(id % 210 < 10, string(id % 210), {audience_user_expr}) AS user_name",
    )
    expected_pair_count = 2_000 * (channels_per_audience - 1)
    assert (
        overlap.find_similar_channels(memberships_df, 5, 10).count()
        == expected_pair_count
    )
    assert candidate_counts == [expected_pair_count * 200 * channels_per_audience**2]


def find_components(edges) -> set[frozenset]:
    components = set()
    for edge in edges:
        overlapping = {
            component for component in components if not component.isdisjoint(edge)
        }
        components = components - overlapping | {frozenset(edge).union(*overlapping)}
    return components


@pytest.mark.parametrize("max_spread", [1, 6, 1_000])
def test_spanning_links_yield_same_components_as_all_similar_pairs(spark, max_spread):
    rng = random.Random(6)
    audiences = {
        f"c{n}": {f"bot{n % 6}-{bot}" for bot in range(rng.choice([3, 4, 5, 5, 8]))}
        | {f"fan{n % 6}-{n // 30}-{rng.randrange(9)}" for _ in range(rng.randrange(8))}
        | {f"own{n}-{user}" for user in range(rng.randrange(70))}
        for n in range(150)
    }
    # "greatest" meets the Jaccard threshold with "smallest", but not with "middle" (same bots).
    for name, num_bots, num_exclusive_users in [
        ("smallest", 5, 0),
        ("middle", 6, 34),
        ("greatest", 6, 44),
    ]:
        audiences[name] = {
            *(f"bot{n}" for n in range(num_bots)),
            *(f"{name}{n}" for n in range(num_exclusive_users)),
        }
    rows = [(channel, user) for channel, users in audiences.items() for user in users]
    memberships_df = table(spark, "channel STRING, user_name STRING", rows)
    expected = find_components(
        (a, b)
        for (a, users_a), (b, users_b) in combinations(audiences.items(), 2)
        if len(users_a & users_b) >= max(5, len(users_a | users_b) / 10)
    )
    assert len(expected) > 5 and {"smallest", "middle", "greatest"} in expected
    assert (
        find_components(
            collect_sorted_rows(
                overlap.find_spanning_links(memberships_df, 5, 10, max_spread)
            )
        )
        == expected
    )


def test_spanning_link_count_is_linear_for_small_channels_sharing_bots(spark):
    user_expr = "CASE WHEN id % 20 < 5 THEN id % 20 WHEN id % 20 = 5 THEN -1 - id div 40 ELSE id END"
    memberships_df = spark.range(20_000 * 20).selectExpr(
        "string(id div 20) AS channel", f"string({user_expr}) AS user_name"
    )
    assert overlap.find_spanning_links(memberships_df, 5, 10).count() == 19_999 + 10_000


def test_iteration_checkpoint_retains_only_latest_table(spark):
    checkpoint, files = folders.IterationCheckpoint(), []
    df = spark.range(1, numPartitions=1)
    for _ in range(3):
        df = checkpoint.advance(df.selectExpr("id + 1 AS id"))
        files += df.inputFiles()
    assert [folders.exists(spark, file) for file in files] == [False, False, True]
    assert collect_sorted_rows(df) == [(3,)]


def test_top_n_is_exact_for_large_n(spark):
    df = spark.range(9_000).selectExpr("id % 2 AS key", "id div 2 AS score")
    expected = [
        (key, 4_500 - rank, rank) for key in (0, 1) for rank in range(1_500, 0, -1)
    ]
    assert collect_sorted_rows(keyed.top(df, ["key"], ["score"], 1_500)) == expected


def test_forward_fill_spans_multiple_blocks(spark):
    values = [None, 1, None, None, 2, 3, None]
    seconds = [0, 1, 1, 90_000, 90_001, 90_002, 10**7]
    rows = [
        (key, timestamp_at(s), n, v)
        for key in "ab"
        for n, (s, v) in enumerate(zip(seconds, values))
    ]
    events_df = table(spark, "key STRING, ts TIMESTAMP, seq INT, value INT", rows)
    result_df = ordered.forward_fill(
        events_df, ["key"], ["ts", "seq"], {"last": F.col("value")}
    )
    assert [row[-1] for row in collect_sorted_rows(result_df)] == [
        None,
        1,
        1,
        1,
        2,
        3,
        3,
    ] * 2


def test_connected_components_handles_long_chains_in_any_order(spark):
    shuffled_nodes = random.Random(4).sample(range(100), 100)
    edges = [
        *pairwise(shuffled_nodes),
        *pairwise(range(100, 200)),
        *((250, n) for n in range(200, 251)),
    ]
    roots_df = graph.connected_components(
        table(spark, "a INT, b INT", edges + edges[:5]), "a", "b"
    )
    assert collect_sorted_rows(roots_df) == [
        (node, node // 100 * 100) for node in range(251) if node % 100
    ]


@pytest.mark.parametrize("max_broadcast_nodes", [4, 5])
def test_page_rank_redistributes_dangling_node_mass_uniformly(
    spark, max_broadcast_nodes
):
    weighted_edges = [
        ("a", "b", 0.75),
        ("a", "c", 0.25),
        ("b", "a", 1.0),
        ("e", "a", 1.0),
    ]
    ranks = dict.fromkeys("abcde", 0.2)
    for _ in range(7):
        base_rank = (0.15 + 0.85 * (ranks["c"] + ranks["d"])) / 5
        ranks = {
            node: base_rank
            + 0.85
            * sum(
                ranks[src] * weight
                for src, dst, weight in weighted_edges
                if dst == node
            )
            for node in ranks
        }
    nodes_df = table(spark, "node STRING", [(node,) for node in ranks])
    edges_df = table(
        spark, "source STRING, target STRING, share DOUBLE", weighted_edges
    )
    result_df = graph.page_rank(nodes_df, edges_df, 7, 0.85, max_broadcast_nodes)
    assert dict(collect_sorted_rows(result_df)) == pytest.approx(ranks, rel=1e-12)
