"""Build the JSON documents that the dashboard loads."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatgauge.functions.jsontext import lower_hex_escapes, to_json_text
from chatgauge.operators.boards import Boards, rank

# Maps each JSON key of a chart point to its source column, in serialization order.
POINT_KEYS = {
    "date": "date_key",
    "count": "message_count",
    "time": "time_ms",
    "viewers": "viewers",
    "messageLength": "token_count",
}


def build_history_documents(history: DataFrame) -> DataFrame:
    """Build one document per channel and day. Its size is bounded by the 8,640 windows in a day."""
    point = F.struct(*(F.col(column).alias(key) for key, column in POINT_KEYS.items()))
    points = F.sort_array(F.collect_list(F.struct("time_ms", point.alias("point"))))[
        "point"
    ]
    document = F.struct(
        F.col("channel").alias("channelName"), points.alias("channelViews")
    )
    return (
        history.groupBy("channel", "date_key")
        .agg(F.count("*").alias("points"), to_json_text(document).alias("document"))
        .withColumn("document", lower_hex_escapes("document"))
    )


def _format_score(score: Column) -> Column:
    """Format a score without the scientific notation that Spark uses for large doubles.

    Infinity is written as a string because JSON numbers cannot represent it.
    """
    decimal_text = score.try_cast("decimal(38, 1)").cast("string")
    return F.when(score == float("inf"), '"Infinity"').otherwise(decimal_text)


def build_board_documents(scores_df: DataFrame, boards: Boards = Boards()) -> DataFrame:
    """Build one document per leaderboard from channel scores, including empty leaderboards."""
    item_prefix = F.regexp_replace(
        to_json_text(F.struct(F.col("channel").alias("name"))), r"\}\z", ""
    )
    item = F.concat(
        item_prefix, F.lit(',"value":'), _format_score(F.col("score")), F.lit("}")
    )
    sorted_items = F.sort_array(F.collect_list(F.struct("place", item.alias("item"))))[
        "item"
    ]
    items_by_metric = (
        rank(scores_df, boards)
        .groupBy("metric")
        .agg(F.array_join(sorted_items, ",").alias("items"))
    )
    document = F.concat_ws("", F.lit('{"top":['), "items", F.lit("]}"))
    return (
        scores_df.sparkSession.range(1, numPartitions=1)
        .select(boards.each_metric())
        .join(items_by_metric, "metric", "left")
        .select("metric", document.alias("document"))
        .withColumn("document", lower_hex_escapes("document"))
    )
