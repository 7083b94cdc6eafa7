"""Channel segmentation by audience, chat activity and message length."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatgauge.folders import materialize
from chatgauge.models.fitting import feature_vector
from chatgauge.operators.history import filter_with_viewers

_FEATURES = ("mean_viewers", "mean_activity", "spam")
# k-means converges to a local optimum; taking the best of several seeds makes a poor one unlikely.
_SEEDS = (1, 2, 3)
_CHANNELS_PER_TASK = 200_000


def _standardise_features(profiles: DataFrame) -> DataFrame:
    """Add a `features` vector with the z-score of each log-transformed feature."""
    log_features = {f"z_{feature}": F.log1p(feature) for feature in _FEATURES}
    stat_exprs = (
        F.array(
            F.avg(column), F.when(F.min(column) < F.max(column), F.stddev_pop(column))
        )
        for column in log_features.values()
    )
    stats = profiles.select(*stat_exprs).first()
    # Round off floating-point noise in the statistics, which depends on the order of summation.
    scaled = {
        name: F.round((column - mean) / stddev, 9) if stddev else F.lit(0.0)
        for (name, column), (mean, stddev) in zip(log_features.items(), stats)
    }
    return profiles.withColumns(scaled).select(
        *profiles.columns, feature_vector(list(scaled))
    )


def segment_channels(history: DataFrame, num_segments: int = 5) -> DataFrame:
    """Cluster channels with k-means. Segments are numbered by ascending audience size."""
    profiles = materialize(
        filter_with_viewers(history)
        .groupBy("channel")
        .agg(
            F.avg("viewers").alias("mean_viewers"),
            F.avg("message_count").alias("mean_activity"),
            (F.sum("token_count") / F.sum("message_count")).alias("spam"),
        )
    )
    num_channels = profiles.count()
    if not num_channels:
        return profiles.withColumn("segment", F.lit(0))
    # Seeded sampling is reproducible only with deterministic partitioning and row order.
    features_df = (
        _standardise_features(profiles)
        .repartition(math.ceil(num_channels / _CHANNELS_PER_TASK), "channel")
        .sortWithinPartitions("channel")
    )
    models = (
        KMeans(k=num_segments, seed=seed, maxIter=100, tol=1e-3).fit(features_df)
        for seed in _SEEDS
    )
    best_model = min(models, key=lambda model: round(model.summary.trainingCost, 6))
    centroids = [tuple(centroid) for centroid in best_model.clusterCenters()]
    segment_ids = F.lit([sorted(centroids).index(centroid) for centroid in centroids])
    return best_model.transform(features_df).select(
        *profiles.columns, segment_ids[F.col("prediction")].alias("segment")
    )
