"""Export dashboard documents as JSON Lines files. Each export needs its own output folder."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatgauge.folders import repartition_for_write
from chatgauge.operators.boards import Boards
from chatgauge.operators.documents import build_board_documents, build_history_documents


def _export_documents(
    documents: DataFrame, folder: str, partition_col: str
) -> DataFrame:
    repartition_for_write(
        documents.select("document", partition_col), partition_col
    ).write.partitionBy(partition_col).text(folder)
    # Parse the partition value from the path: partition discovery fails when there are no files.
    exported = documents.sparkSession.read.text(folder, recursiveFileLookup=True)
    partition_value = F.regexp_extract(
        "_metadata.file_path", f"/{partition_col}=([^/]*)/[^/]*$", 1
    )
    return exported.select(
        partition_value.alias(partition_col), F.col("value").alias("document")
    )


def export_history(history: DataFrame, folder: str) -> DataFrame:
    """Write one document per channel and day, partitioned by date, and return the exported rows."""
    partial_schema = "channelName STRING, channelViews ARRAY<STRUCT<time BIGINT>>"
    return (
        _export_documents(build_history_documents(history), folder, "date_key")
        .withColumn("parsed", F.from_json("document", partial_schema))
        .select(
            F.col("parsed.channelName").alias("channel"),
            "date_key",
            F.size("parsed.channelViews").cast("long").alias("points"),
            "document",
        )
    )


def export_boards(
    scores: DataFrame, folder: str, boards: Boards = Boards()
) -> DataFrame:
    """Write one document per leaderboard, partitioned by metric, and return the exported rows."""
    return _export_documents(build_board_documents(scores, boards), folder, "metric")
