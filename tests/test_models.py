"""Test model accuracy on held-out or injected cases, and check for future data leakage.

The generated chat data, including bots and message floods, is synthetic.
"""

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from chatgauge.models import (
    bots,
    expected_chat,
    forecast,
    highlights,
    returning,
    segments,
)
from chatgauge.operators.history import resolve_history
from chatgauge.plans import models, models_sql
from chatgauge.plans.defaults import PREDICTION_DAY
from chatgauge.schemas import DIRECTORY_ENTRIES_SCHEMA
from chatgauge.sources.tables import read_table
from tests.build import (
    timestamp_at,
    message,
    messages,
    collect_sorted_rows,
    table,
    write,
    writes,
)
from tests.compare import assert_matches_sql


def area_under_curve(labels: pd.Series, scores: pd.Series) -> float:
    num_positives = labels.sum()
    u_statistic = scores.rank()[labels].sum() - num_positives * (num_positives + 1) / 2
    return u_statistic / num_positives / (len(labels) - num_positives)


def test_every_window_with_a_successor_gets_a_finite_forecast(spark, capture):
    result_df = models.activity_forecast(spark, capture)
    assert_matches_sql(
        result_df.drop("predicted"), models_sql.WINDOWS_TO_FORECAST, capture
    )
    assert all(
        0 <= predicted < float("inf")
        for (predicted,) in collect_sorted_rows(result_df, "predicted")
    )


def test_forecast_beats_persistence_baseline_without_data_leakage(spark, sample):
    history_df = resolve_history(read_table(spark, str(sample), "status_history"))
    result_df = forecast.backtest(history_df, PREDICTION_DAY)
    joined_df = result_df.join(history_df, ["channel", "window_end"])
    counts = collect_sorted_rows(joined_df, "actual", "predicted", "message_count")
    actual, predicted, baseline = np.log1p(counts).T
    assert np.mean((predicted - actual) ** 2) <= 0.8 * np.mean((baseline - actual) ** 2)

    is_past = F.col("window_end") <= timestamp_at(-120)
    perturbed_history_df = history_df.withColumn(
        "message_count", F.when(is_past, F.col("message_count")).otherwise(10_000)
    )
    perturbed_result_df = forecast.backtest(perturbed_history_df, PREDICTION_DAY)
    expected = np.array(collect_sorted_rows(result_df.where(is_past), "predicted"))
    assert np.array(
        collect_sorted_rows(perturbed_result_df.where(is_past), "predicted")
    ) == pytest.approx(expected)


def test_forecast_learns_growth_trend_from_fifty_examples(spark):
    history_writes = [
        write(n, "a", 10 * n, round(1_000 * 1.05**n)) for n in range(-53, 8)
    ]
    result_df = forecast.backtest(
        resolve_history(writes(spark, history_writes)), timestamp_at(0)
    )
    actual, predicted = np.array(
        collect_sorted_rows(result_df, "actual", "predicted")
    ).T
    assert len(actual) == 5 and predicted == pytest.approx(actual, rel=0.15)


def test_top_channel_forecast_ignores_spike_and_ranks_only_active_channels(spark):
    rng = random.Random(3)
    baselines = {"small": 10, "middle": 40, "large": 160, "Error": 900, "gone": 900}
    counts = {
        (channel, end_s): round(baseline * rng.lognormvariate(0, 0.3))
        for channel, baseline in baselines.items()
        for end_s in range(-3_000, -100 if channel == "gone" else 10, 10)
    }
    counts |= {("small", 0): 100, ("small", 10): 10**6}
    history_df = resolve_history(
        writes(spark, [write(0, *key, count) for key, count in counts.items()])
    )
    actual = collect_sorted_rows(
        forecast.forecast_top_channels(history_df, timestamp_at(5)),
        "place",
        "channel",
        "predicted",
    )
    assert actual == [
        (rank, channel, pytest.approx(baselines[channel], rel=0.3))
        for rank, channel in enumerate(["large", "middle", "small"], 1)
    ]


def test_every_chatter_on_prediction_day_gets_a_return_probability(spark, capture):
    result_df = models.chatter_return_model(spark, capture)
    assert_matches_sql(
        result_df.drop("probability"), models_sql.CHATTERS_OF_THE_DAY, capture
    )
    assert all(
        0 <= probability <= 1
        for (probability,) in collect_sorted_rows(result_df, "probability")
    )


def test_return_model_meets_auc_threshold_without_data_leakage(spark, sample):
    chat_df = read_table(spark, str(sample), "chat_messages")
    result_pdf = (
        returning.predict_returns(chat_df, PREDICTION_DAY)
        .orderBy("user_name")
        .toPandas()
    )
    assert area_under_curve(result_pdf.returned, result_pdf.probability) >= 0.72
    past_only_result_df = returning.predict_returns(
        chat_df.where(F.col("ts") < timestamp_at(0)), PREDICTION_DAY
    )
    assert np.allclose(
        past_only_result_df.orderBy("user_name").toPandas().probability,
        result_pdf.probability,
    )


def test_every_channel_with_an_audience_gets_one_of_five_segments(spark, capture):
    result_df = models.channel_segments(spark, capture)
    assert_matches_sql(result_df.drop("segment"), models_sql.CHANNEL_PROFILES, capture)
    assert collect_sorted_rows(result_df.select("segment").distinct()) == [
        (0,),
        (1,),
        (2,),
        (3,),
        (4,),
    ]


def test_segments_are_compact_and_independent_of_partitioning(spark, sample):
    history_df = resolve_history(read_table(spark, str(sample), "status_history"))
    result_df = segments.segment_channels(history_df)
    result_pdf = result_df.toPandas()
    features = np.log1p(result_pdf[["mean_viewers", "mean_activity", "spam"]])
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(result_pdf.segment).mean()
    squared_distances = (
        (features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)

    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert centroids.mean_viewers.is_monotonic_increasing
    assert (squared_distances.argmin(axis=1) == result_pdf.segment).mean() >= 0.95
    assert (
        squared_distances[result_pdf.index, result_pdf.segment].sum()
        <= 0.4 * (features**2).to_numpy().sum()
    )
    assert collect_sorted_rows(
        segments.segment_channels(history_df.repartition(7))
    ) == collect_sorted_rows(result_df)


def test_models_handle_identical_channels(spark):
    history_df = resolve_history(
        writes(spark, [write(n, f"c{n}", 0, count=4, viewers=7) for n in range(3)])
    )
    assert (
        collect_sorted_rows(segments.segment_channels(history_df), "segment")
        == [(0,)] * 3
    )
    ratios = collect_sorted_rows(
        expected_chat.score_channel_days(history_df), "chat_ratio", "suspicious"
    )
    assert ratios == [(pytest.approx(1.0), False)] * 3


def generate_normal_chat(
    rng: random.Random, num_users: int, duration_s: int
) -> list[tuple]:
    """Generate random (second, channel, user, text) posts, with each user in a single channel."""
    return [
        (
            rng.uniform(0, duration_s),
            f"c{user % 3}",
            f"user{user}",
            f"word{rng.randrange(500)} too",
        )
        for user in range(num_users)
        for _ in range(int(5 * rng.paretovariate(1.5)))
    ]


def test_highlights_detect_multi_user_bursts_and_ignore_single_user_floods(spark):
    rng = random.Random(0)
    injected_bursts = {
        (f"c{n}", start + 100 * n) for n in range(3) for start in (600, 1_700, 2_900)
    }
    posts = generate_normal_chat(rng, 400, 3_600)
    for channel, start in sorted(injected_bursts):
        posts += [
            (start + rng.expovariate(1 / 12), channel, f"fan{n}", "WOW!")
            for n in range(60)
        ]
    posts += [(1_200 + n / 10, "c0", "flooder", "WOW!") for n in range(300)]
    chat_df = messages(spark, [message(seq, *post) for seq, post in enumerate(posts)])
    entries = [
        (timestamp_at(s), n, f"c{n}", 100, "go", 0)
        for s in range(0, 3_600, 20)
        for n in range(3)
    ]

    entries_df = table(spark, DIRECTORY_ENTRIES_SCHEMA, entries)
    highlights_df = highlights.find_highlights(chat_df, entries_df, per_broadcast=3)
    clips = collect_sorted_rows(highlights_df, "channel", "clip_start", "clip_end")
    assert (
        len(clips)
        == len(injected_bursts)
        == highlights_df.where("has_evidence").count()
    )
    for (channel, start), (clip_channel, clip_start, clip_end) in zip(
        sorted(injected_bursts), clips
    ):
        assert clip_channel == channel and clip_start <= timestamp_at(start) < clip_end


def test_broadcast_with_steady_activity_has_no_highlight_evidence(spark):
    chat_df = messages(
        spark, [message(n, 37 * n, user=f"user{n % 9}") for n in range(90)]
    )
    entries = [
        (timestamp_at(second), 0, "a", 100, "go", 0) for second in range(0, 3_600, 20)
    ]
    highlights_df = highlights.find_highlights(
        chat_df, table(spark, DIRECTORY_ENTRIES_SCHEMA, entries)
    )
    assert highlights_df.where("has_evidence").isEmpty()


def test_capture_highlights_are_ranked_and_over_a_minute_apart(spark, capture):
    highlights_pdf = models.highlight_moments(spark, capture).toArrow().to_pandas()
    assert len(highlights_pdf) > 0
    for _, broadcast_pdf in highlights_pdf.sort_values("place").groupby(
        ["channel", "started_at"]
    ):
        assert list(broadcast_pdf.place) == list(range(1, len(broadcast_pdf) + 1))
        assert broadcast_pdf.excitement.is_monotonic_decreasing
        assert (
            broadcast_pdf.moment.sort_values().diff().dropna().dt.total_seconds() > 60
        ).all()


def test_detects_each_bot_type_without_false_positives(spark):
    rng = random.Random(1)
    day_s = 86_400
    posts = generate_normal_chat(rng, 600, day_s)
    posts += [
        (rng.uniform(0, day_s), "c0", "keen", f"word{rng.randrange(500)}")
        for _ in range(400)
    ]
    bot_posts_by_signal = {
        "channels": [(rng.uniform(0, day_s), f"c{n}", f"ad {n}") for n in range(60)],
        "channel_hops": [
            (rng.uniform(0, 1_500), f"c{n % 3}", f"hop {n}") for n in range(60)
        ],
        "rapid_messages": [(rng.uniform(0, 10), "c0", f"flood {n}") for n in range(60)],
        "clockwork_messages": [(120 * n, "c0", f"time {n}") for n in range(60)],
        "repeated_texts": [
            (rng.uniform(0, day_s), "c0", "follow me") for _ in range(60)
        ],
    }
    for signal, rows in bot_posts_by_signal.items():
        posts += [(second, channel, signal, text) for second, channel, text in rows]
    scored_df = bots.score_accounts(
        messages(spark, [message(n, *post) for n, post in enumerate(posts)])
    )
    actual = collect_sorted_rows(
        scored_df.where("is_automated"), "user_name", "telltale"
    )
    assert actual == sorted((signal, signal) for signal in bot_posts_by_signal)
    assert scored_df.count() == scored_df.where("bot_score >= 0").count() == 606


def test_active_multi_channel_users_are_not_flagged_as_bots(spark):
    rng = random.Random(2)
    posts = []
    for user in range(900):
        followed_channels = rng.sample(range(80), rng.choice([1, 1, 2, 4]))
        for _ in range(min(int(8 * rng.paretovariate(1.1)), 900)):
            text = f"word{rng.randrange(2_000)}"
            posts.append(
                (
                    rng.uniform(0, 14_400),
                    f"c{rng.choice(followed_channels)}",
                    f"user{user}",
                    text,
                )
            )
    posts += [
        (rng.uniform(0, 14_400), f"c{n % 80}", "roamer", f"word{n}") for n in range(600)
    ]
    scored_df = bots.score_accounts(
        messages(spark, [message(n, *post) for n, post in enumerate(posts)])
    )
    assert scored_df.where("channel_hops > 200").count() > 2
    assert collect_sorted_rows(
        scored_df.where("is_automated"), "user_name", "telltale"
    ) == [("roamer", "channels")]


def test_engagement_can_exclude_automated_accounts(spark):
    senders = ["person", None, "bot", "bot"]
    chat_df = messages(
        spark, [message(n, 30 * n, user=u, viewers=500) for n, u in enumerate(senders)]
    )
    scored_df = spark.createDataFrame(
        [("bot", True), ("person", False)], ["user_name", "is_automated"]
    )
    assert collect_sorted_rows(
        bots.compute_engagement_without_bots(chat_df, scored_df)
    ) == [("a", "20240301", 4, 2, 4.0, 2.0)]
