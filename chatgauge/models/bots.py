"""Unsupervised bot detection.

Nearly all accounts are human, so the data provide a baseline for human behavior. For each behavior
feature, a Poisson regression predicts the expected count from the account's message count, and a
second fit estimates the variance between accounts. High activity alone is therefore not suspicious.
An account is flagged as automated if its features jointly exceed the baseline by a wide margin.
"""

from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatgauge.folders import materialize
from chatgauge.functions.time import (
    MICROS_PER_SECOND,
    MINUTE_S,
    day_key,
    epoch_day,
    micros_between,
    slot,
)
from chatgauge.models.fitting import fit_linear_predictor, surprise
from chatgauge.operators.envelope import from_known_users, exclude_error_channel
from chatgauge.operators.keyed import as_lookup
from chatgauge.operators.ordered import with_adjacent_events

BEHAVIOR_FEATURES = (
    "channels",
    "channel_hops",
    "rapid_messages",
    "clockwork_messages",
    "repeated_texts",
)

# Observations at or above this z-score are excluded from the refit to avoid skewing the baseline.
_OUTLIER_THRESHOLD = 3.0
# Scripts add jitter, so two message intervals count as equal within this relative tolerance.
_JITTER = 0.2
# Small samples can look anomalous by chance. An account with this many messages gets half its score.
_HALF_EVIDENCE = 3


def compute_account_features(messages: DataFrame) -> DataFrame:
    """Compute the message count and each of the `BEHAVIOR_FEATURES` per user."""
    posts = from_known_users(messages)
    events = posts.select("user_name", "channel", "ts", "seq")
    prev_gap_s = micros_between("previous.ts", "ts") / MICROS_PER_SECOND
    next_gap_s = micros_between("ts", "next.ts") / MICROS_PER_SECOND
    is_channel_hop = (F.col("previous.channel") != F.col("channel")) & (
        prev_gap_s < MINUTE_S
    )
    is_periodic = (prev_gap_s >= 1) & (
        F.abs(next_gap_s - prev_gap_s) < _JITTER * prev_gap_s
    )
    timing = (
        with_adjacent_events(events, ["user_name"], ["channel"], 10 * MINUTE_S)
        .groupBy("user_name")
        .agg(
            F.count("*").alias("message_count"),
            F.count_distinct("channel").alias("channels"),
            F.count_if(is_channel_hop).alias("channel_hops"),
            F.count_if(prev_gap_s < 1).alias("rapid_messages"),
            F.count_if(is_periodic).alias("clockwork_messages"),
        )
    )
    repeats = F.count("*") - F.count_distinct(F.xxhash64("message"))
    return timing.join(
        posts.groupBy("user_name").agg(repeats.alias("repeated_texts")), "user_name"
    )


def _fit_baseline(observations: DataFrame) -> Column:
    """Fit all features in one model and return the expected `times` given `message_count`."""
    feature = F.col("habit")
    intercepts = [(feature == name).cast("double") for name in BEHAVIOR_FEATURES]
    slopes = [indicator * F.log("message_count") for indicator in intercepts]
    # Pool accounts with the same message count into one example, weighted so the most active do
    # not dominate. A pseudocount of 0.5 keeps the fit finite for a feature that never occurs.
    examples = materialize(
        observations.groupBy(feature, "message_count").agg(
            ((F.sum("times") + 0.5) / F.count("*")).alias("label"),
            (F.count("*") / F.col("message_count")).alias("say"),
        )
    )
    if examples.isEmpty():
        return F.lit(0.0)
    poisson = GeneralizedLinearRegression(
        family="poisson", weightCol="say", fitIntercept=False, regParam=1e-6, tol=1e-2
    )
    return F.exp(fit_linear_predictor(poisson, examples, intercepts + slopes))


def _fit_variance(residuals: DataFrame) -> Column:
    """Fit the variance of `residual` as a linear function of the `expected` count, per feature.

    Poisson noise alone gives a variance of 1. Differences between users' underlying rates add
    overdispersion that grows linearly with the count.
    """
    expected = F.col("expected")
    squared = F.col("residual") ** 2
    weight = 1 / (1 + expected) ** 2
    terms = (expected, squared, expected**2, expected * squared)
    means = residuals.groupBy("habit").agg(
        *(F.sum(weight * term) / F.sum(weight) for term in terms)
    )
    variance = F.lit(1.0)
    for feature, x, y, xx, xy in means.collect():
        slope = max((xy - x * y) / (xx - x * x), 0.0) if xx > x * x else 0.0
        fitted_variance = F.when(F.col("habit") == feature, y + slope * (expected - x))
        variance = F.greatest(variance, fitted_variance)
    return variance


def _with_z_score(observations: DataFrame, reference: DataFrame) -> DataFrame:
    """Add `excess`, the z-score of `times` against a baseline fitted on `reference`."""
    baseline = _fit_baseline(reference)
    residual = surprise(F.col("times"), F.col("expected"))

    def with_residual(df: DataFrame) -> DataFrame:
        return df.withColumn("expected", baseline).withColumn("residual", residual)

    z_score = F.col("residual") / F.sqrt(_fit_variance(with_residual(reference)))
    return with_residual(observations).select(
        *observations.columns, z_score.alias("excess")
    )


def score_accounts(messages: DataFrame, threshold: float = 4.0) -> DataFrame:
    """Return each account's features, `bot_score`, most anomalous feature and `is_automated` flag.

    The score is the Euclidean norm of the positive z-scores across all features. Every account
    contributes to the baseline and is scored. Scores are shrunk for accounts with few messages.
    """
    accounts = materialize(compute_account_features(messages))
    feature_map = F.map_from_arrays(
        F.lit(list(BEHAVIOR_FEATURES)), F.array(*BEHAVIOR_FEATURES)
    )
    observations = accounts.select(
        "user_name", "message_count", F.explode(feature_map).alias("habit", "times")
    )
    z_score = F.col("excess")
    inliers = _with_z_score(observations, observations).where(
        z_score < _OUTLIER_THRESHOLD
    )
    distance = F.sqrt(F.sum(F.greatest(z_score, F.lit(0.0)) ** 2))
    shrinkage_factor = 1 / (1 + (_HALF_EVIDENCE / F.max("message_count")) ** 2)
    scores = (
        _with_z_score(observations, materialize(inliers))
        .groupBy("user_name")
        .agg(
            F.round(distance * shrinkage_factor, 3).alias("bot_score"),
            F.max(F.struct(z_score, "habit"))["habit"].alias("telltale"),
        )
    )
    is_automated = F.col("bot_score") >= threshold
    return accounts.join(scores, "user_name").withColumn("is_automated", is_automated)


def compute_engagement_without_bots(
    messages: DataFrame, scored_accounts: DataFrame
) -> DataFrame:
    """Compute engagement per channel and day, both with and without automated accounts.

    Engagement is messages per 1,000 viewer-minutes, counting only minutes with chat activity.
    """
    bots = as_lookup(
        scored_accounts.where("is_automated").select("user_name", "is_automated")
    )
    total = F.sum("message_count")
    automated = F.sum("automated_messages")
    thousand_viewer_minutes = F.sum("viewers") / 1_000
    return (
        exclude_error_channel(messages)
        .join(bots, "user_name", "left")
        .groupBy("channel", epoch_day("ts").alias("day"), slot("ts", MINUTE_S))
        .agg(
            F.count("*").alias("message_count"),
            F.count("is_automated").alias("automated_messages"),
            F.max("viewers").alias("viewers"),
        )
        .groupBy("channel", day_key("day").alias("date_key"))
        .agg(
            total.alias("message_count"),
            automated.alias("automated_messages"),
            F.try_divide(total, thousand_viewer_minutes).alias("engagement"),
            F.try_divide(total - automated, thousand_viewer_minutes).alias(
                "human_engagement"
            ),
        )
    )
