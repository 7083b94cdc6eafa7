"""Model expected chat activity by audience size and flag channels with suspiciously little chat."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatgauge.folders import materialize
from chatgauge.operators.history import filter_with_viewers


def score_channel_days(history: DataFrame, min_chat_ratio: float = 1 / 3) -> DataFrame:
    """Compare each channel-day's mean chat activity with a global power-law fit on viewer count."""
    days = materialize(
        filter_with_viewers(history)
        .groupBy("channel", "date_key")
        .agg(
            F.avg("viewers").alias("mean_viewers"),
            F.avg("message_count").alias("mean_activity"),
        )
    )
    log_viewers = F.log("mean_viewers")
    log_activity = F.log("mean_activity")
    # Rounding error can give a constant column a tiny variance, producing an arbitrary slope.
    has_variance = F.min(log_viewers) < F.max(log_viewers)
    slope = F.when(has_variance, F.regr_slope(log_activity, log_viewers)).otherwise(0.0)
    intercept = F.avg(log_activity) - slope * F.avg(log_viewers)
    coeffs = days.select(
        F.struct(slope.alias("slope"), intercept.alias("intercept"))
    ).scalar()
    expected = F.exp(F.col("line.intercept") + F.col("line.slope") * log_viewers)
    return (
        days.withColumn("line", coeffs)
        .withColumn("expected_activity", expected)
        .withColumn("chat_ratio", F.col("mean_activity") / F.col("expected_activity"))
        .withColumn("suspicious", F.col("chat_ratio") < min_chat_ratio)
        .drop("line")
    )
