"""Tests that ranking leaderboards over time keeps partition sizes bounded. Channels are synthetic."""

import pytest
from pyspark.sql import functions as F

from chatgauge import schemas
from chatgauge.analytics import leaders
from chatgauge.operators import boards, keyed, spans
from chatgauge.operators.requests import resolve_board_requests
from tests.build import timestamp_at, collect_sorted_rows, table, write, writes

ROWS_PER_TASK = 2_000


@pytest.fixture
def history(spark):
    rows = [
        write(n, f"c{n % 100}", 60 * n, count=n % 7 + 1, viewers=n) for n in range(300)
    ]
    return writes(spark, rows)


def assert_ranked_in_small_tasks(monkeypatch, query):
    expected = collect_sorted_rows(query())
    partition_sizes = []

    def top_at_slots_spy(blocks_df, *args):
        partition_counts_df = blocks_df.groupBy(F.spark_partition_id()).count()
        partition_sizes.extend(row["count"] for row in partition_counts_df.collect())
        return spans.top_at_slots(blocks_df, *args)

    monkeypatch.setattr(boards, "top_at_slots", top_at_slots_spy)
    monkeypatch.setattr(spans, "ROWS_PER_TASK", ROWS_PER_TASK)
    assert expected and collect_sorted_rows(query()) == expected
    assert max(partition_sizes) < 2 * ROWS_PER_TASK < sum(partition_sizes) / 3


def test_tenure_ranking_has_bounded_partition_size(history, monkeypatch):
    assert_ranked_in_small_tasks(
        monkeypatch, lambda: leaders.compute_leaderboard_tenure(history)
    )


def test_skewed_block_is_split_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(spans, "ROWS_PER_TASK", ROWS_PER_TASK)
    block_df = spark.range(20 * ROWS_PER_TASK).selectExpr(
        "id", "7 AS block", "0 AS level"
    )
    partition_counts_df = (
        spans.repartition_blocks(block_df, "id").groupBy(F.spark_partition_id()).count()
    )
    assert (
        max(row["count"] for row in partition_counts_df.collect()) < 5 * ROWS_PER_TASK
    )


def test_request_ranking_has_bounded_partition_size(spark, history, monkeypatch):
    metrics = list(boards.SKIPPED_LEADERS)
    request_rows = [
        (n, timestamp_at(5 * n), metrics[n % 4], None, None) for n in range(4_000)
    ]
    requests_df = table(spark, schemas.READ_REQUESTS_SCHEMA, request_rows)
    resets_df = table(spark, schemas.BOARD_RESETS_SCHEMA, [(timestamp_at(600),)])
    assert_ranked_in_small_tasks(
        monkeypatch, lambda: resolve_board_requests(requests_df, history, resets_df)
    )


def test_timeline_ranking_has_bounded_partition_size(history, monkeypatch):
    assert_ranked_in_small_tasks(
        monkeypatch, lambda: leaders.build_leaderboard_timeline(history)
    )


def test_per_slot_top_n_merge_has_bounded_partition_size(history, monkeypatch):
    expected = collect_sorted_rows(leaders.build_leaderboard_timeline(history))
    partition_sizes = []

    def top_spy(df, keys, *args):
        if "slot" in keys:
            partition_counts_df = df.groupBy(F.spark_partition_id()).count()
            partition_sizes.extend(
                row["count"] for row in partition_counts_df.collect()
            )
        return keyed.top(df, keys, *args)

    monkeypatch.setattr(spans, "top", top_spy)
    monkeypatch.setattr(spans, "ROWS_PER_TASK", ROWS_PER_TASK)
    assert (
        expected
        and collect_sorted_rows(leaders.build_leaderboard_timeline(history)) == expected
    )
    assert max(partition_sizes) < 2 * ROWS_PER_TASK < sum(partition_sizes) / 3


def test_timeline_plan_has_no_broadcast(history):
    timeline_df = leaders.build_leaderboard_timeline(history)
    assert timeline_df.collect()
    assert (
        "Broadcast" not in timeline_df._jdf.queryExecution().executedPlan().toString()
    )
