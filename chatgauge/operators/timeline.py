"""Timelines and as-of joins for events that affect all channels, such as polls and resets."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatgauge.functions.time import epoch_day, slot

_BUCKETS_PER_STRIDE = 4_096


def build_timeline(
    events: DataFrame, time_col: str, count_col: str, condition: Column
) -> DataFrame:
    """Add `next_ts` and `count_col`, a running count of the events that match `condition`.

    Event timestamps must be distinct. Days are counted in parallel, and the only unpartitioned
    window processes one summary row per day.
    """
    tagged_events = events.withColumns(
        {"_day": epoch_day(time_col), "_weight": condition.cast("long")}
    )
    global_window = Window.orderBy("_day")
    daily_offsets = (
        tagged_events.groupBy("_day")
        .agg(F.sum("_weight").alias("total"), F.min(time_col).alias("opening"))
        .select(
            "_day",
            (F.sum("total").over(global_window) - F.col("total")).alias("_before"),
            F.lead("opening").over(global_window).alias("_next_opening"),
        )
    )
    day_window = Window.partitionBy("_day").orderBy(time_col)
    return tagged_events.join(daily_offsets, "_day").select(
        *events.columns,
        (F.col("_before") + F.sum("_weight").over(day_window)).alias(count_col),
        F.coalesce(F.lead(time_col).over(day_window), "_next_opening").alias("next_ts"),
    )


def with_count_as_of(
    df: DataFrame,
    as_of: Column,
    timeline: DataFrame,
    time_col: str,
    count_col: str,
    bucket_s: int,
) -> DataFrame:
    """Add the timeline's `count_col` at each row's `as_of` time, or 0 before the first event.

    This is an as-of join implemented as an equi-join on time buckets. Set `bucket_s` close to the
    typical interval between events. Rows after the last event probe that event's bucket.
    """
    first_bucket = slot("_from", bucket_s)
    last_bucket = slot(F.coalesce("_until", "_from"), bucket_s)
    stride_end = F.least(F.col("_stride") + _BUCKETS_PER_STRIDE - 1, last_bucket)
    # Explode in two steps to keep the arrays small even when events are years apart.
    spans = (
        timeline.select(
            F.col(time_col).alias("_from"), F.col("next_ts").alias("_until"), count_col
        )
        .withColumn(
            "_stride",
            F.explode(
                F.sequence(first_bucket, last_bucket, F.lit(_BUCKETS_PER_STRIDE))
            ),
        )
        .withColumn("_bucket", F.explode(F.sequence("_stride", stride_end)))
    )
    max_bucket = timeline.select(slot(F.max(time_col), bucket_s)).scalar()
    probes = df.withColumn("_probe", F.least(slot(as_of, bucket_s), max_bucket))
    join_condition = (
        (F.col("_probe") == F.col("_bucket"))
        & (as_of >= F.col("_from"))
        & (F.col("_until").isNull() | (as_of < F.col("_until")))
    )
    return probes.join(spans, join_condition, "left").select(
        *df.columns, F.coalesce(count_col, F.lit(0)).alias(count_col)
    )
