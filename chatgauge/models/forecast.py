"""Forecast each channel's chat activity 30 seconds ahead."""

from datetime import datetime

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from chatgauge.folders import materialize
from chatgauge.functions.time import timestamp_literal, plus_seconds
from chatgauge.models.fitting import fit_linear_predictor
from chatgauge.operators.boards import BOARD_SIZE
from chatgauge.operators.envelope import exclude_error_channel
from chatgauge.operators.keyed import top
from chatgauge.operators.ordered import (
    with_bounded_window_columns,
    range_between_seconds,
    sum_between,
)
from chatgauge.operators.status import Windows

HORIZON_S = 30

_LAGS_S = (10, 20, 30)
_ROLLING_MEAN_WINDOWS_S = (60, 180, 600)
_FEATURES = (
    "level",
    "audience",
    "no_audience",
    "presence",
    *(f"level_{lag}s_ago" for lag in _LAGS_S),
    *(f"mean_level_{span}s" for span in _ROLLING_MEAN_WINDOWS_S),
)
# Cap on the log count that keeps the forecast finite. No real count exceeds exp(_MAX_LEVEL).
_MAX_LEVEL = 44.0


def _build_examples(history: DataFrame, horizon_s: int) -> DataFrame:
    """Build lag and rolling features per window, plus the `actual` count `horizon_s` later, if any."""

    def window_columns(order: WindowSpec) -> dict[str, Column]:
        def value_at_offset(offset_s: int, column: str) -> Column:
            return F.max(column).over(range_between_seconds(order, offset_s, offset_s))

        def rolling_sum(value: Column | str, span_s: int) -> Column:
            return sum_between(value, order, -span_s, 0)

        window_counts = {
            span: rolling_sum(F.lit(1), span) for span in _ROLLING_MEAN_WINDOWS_S
        }
        return {
            "actual": value_at_offset(horizon_s, "message_count"),
            "presence": F.log(window_counts[max(_ROLLING_MEAN_WINDOWS_S)]),
            **{
                f"level_{lag}s_ago": F.coalesce(
                    value_at_offset(-lag, "level"), F.lit(0.0)
                )
                for lag in _LAGS_S
            },
            **{
                f"mean_level_{span}s": rolling_sum("level", span) / window_counts[span]
                for span in _ROLLING_MEAN_WINDOWS_S
            },
        }

    base_features = exclude_error_channel(history).select(
        "channel",
        "window_end",
        "message_count",
        F.log1p("message_count").alias("level"),
        F.log1p(F.greatest("viewers", F.lit(0))).alias("audience"),
        (F.col("viewers") <= 0).cast("double").alias("no_audience"),
    )
    return with_bounded_window_columns(
        base_features,
        ["channel"],
        "window_end",
        window_columns,
        back_s=max(_ROLLING_MEAN_WINDOWS_S),
        ahead_s=horizon_s,
    )


def _fit_and_predict(examples: DataFrame) -> Column:
    """Fit a log-scale ridge regression on recent counts and viewers, and return `predicted`.

    The target is the residual from the 3-minute rolling mean. The penalty has the weight of one
    example, so a small training set keeps the forecast near that mean, and an empty one returns it.
    """
    log_count = F.col("mean_level_180s")
    train_df = examples.withColumn("label", F.log1p("actual") - log_count).dropna(
        subset="label"
    )
    if num_examples := train_df.count():
        ridge = LinearRegression(regParam=1 / num_examples, solver="normal")
        log_count += fit_linear_predictor(ridge, train_df, _FEATURES)
    return F.expm1(F.least(F.greatest(log_count, F.lit(0.0)), F.lit(_MAX_LEVEL))).alias(
        "predicted"
    )


def backtest(
    history: DataFrame, train_cutoff: datetime, horizon_s: int = HORIZON_S
) -> DataFrame:
    """Train on history before `train_cutoff`, and return predicted and actual counts from then on."""
    examples = materialize(
        _build_examples(history, horizon_s).where(F.col("actual").isNotNull())
    )
    cutoff = timestamp_literal(train_cutoff)
    predicted = _fit_and_predict(
        examples.where(plus_seconds("window_end", horizon_s) < cutoff)
    )
    return examples.where(F.col("window_end") >= cutoff).select(
        "channel", "window_end", "actual", predicted
    )


def forecast_top_channels(
    history: DataFrame,
    as_of: datetime | None = None,
    size: int = BOARD_SIZE,
    horizon_s: int = HORIZON_S,
) -> DataFrame:
    """Train on history up to `as_of`, and rank the active channels by predicted message count."""
    last_window_end = timestamp_literal(Windows().last_end(as_of))
    examples = materialize(
        _build_examples(
            history.where(F.col("window_end") <= last_window_end), horizon_s
        )
    )
    predictions = examples.where(F.col("window_end") == last_window_end).select(
        "channel", "window_end", "message_count", _fit_and_predict(examples)
    )
    return top(predictions, [], ["predicted", "channel"], size).select(
        "place", *predictions.columns
    )
