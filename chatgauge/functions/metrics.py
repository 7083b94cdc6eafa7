"""The four channel metrics, computed from a window's message_count, token_count and viewers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

METRICS = ("viewers", "activity", "engagement", "spam")
SCORE_COLUMNS = tuple(f"{metric}_score" for metric in METRICS)
WINDOW_S = 30


def engagement(window_s: int = WINDOW_S) -> Column:
    """Return messages per minute per 1,000 viewers, or Infinity if there are no viewers.

    Floating-point division order affects the floored score: 7 messages and 35 viewers give 399.
    """
    viewers = F.col("viewers")
    per_minute = F.col("message_count") * 60.0 / window_s
    return F.when(viewers == 0, float("inf")).otherwise(per_minute / (viewers / 1000.0))


def spam() -> Column:
    """Return the average number of tokens per message."""
    return F.col("token_count") / F.col("message_count")


def metric_value(metric: str, window_s: int = WINDOW_S) -> Column:
    """Return the unrounded metric value used in charts."""
    match metric:
        case "viewers":
            return F.col("viewers").cast("double")
        case "activity":
            return F.col("message_count").cast("double")
        case "engagement":
            return engagement(window_s)
        case "spam":
            return spam()
    raise ValueError(f"unknown metric {metric!r}; choose from {', '.join(METRICS)}")


def score(metric: str, window_s: int = WINDOW_S) -> Column:
    """Return the floored metric value used for leaderboard ranking, preserving Infinity."""
    value = metric_value(metric, window_s)
    # Spark's floor returns a BIGINT. Doubles that would overflow it are already whole numbers.
    return F.when(F.abs(value) < 2.0**53, F.floor(value).cast("double")).otherwise(
        value
    )


def scores(window_s: int = WINDOW_S) -> list[Column]:
    """Return all four score columns, named as in `SCORE_COLUMNS`."""
    return [
        score(metric, window_s).alias(name)
        for metric, name in zip(METRICS, SCORE_COLUMNS)
    ]
