"""Test that reading one large file is split across multiple tasks. The payloads are synthetic."""

import pytest
from pyspark.sql import functions as F

from chatgauge.sources.replay import replay
from chatgauge.sources.topics import ParquetTopic

NUM_RECORDS = 200_000


@pytest.fixture
def records(spark):
    return spark.range(NUM_RECORDS, numPartitions=1).selectExpr(
        "id AS seq",
        "timestamp_millis(id) AS arrival_ts",
        "sha2(string(id), 512) AS payload",
    )


def assert_distributed_across_tasks(df):
    partition_sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert len(df.inputFiles()) == 1 and sum(partition_sizes) == NUM_RECORDS
    assert max(partition_sizes) < 0.75 * NUM_RECORDS


def test_large_topic_file_is_split_across_tasks(spark, tmp_path, records):
    topic = ParquetTopic(spark, str(tmp_path))
    topic.publish(records, "0")
    assert_distributed_across_tasks(topic.read())


def test_large_replay_file_is_split_across_tasks(records):
    (batch,) = replay(records, "seq", deliveries=1)
    assert_distributed_across_tasks(batch.rows)
