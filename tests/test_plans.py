"""Physical plan tests for performance issues that small inputs would not reveal."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatgauge import folders
from chatgauge.analytics import audiences
from chatgauge.operators.directory import read_directory
from chatgauge.operators.keyed import with_total
from chatgauge.operators.ordered import with_adjacent_timestamps
from chatgauge.operators.roster import build_roster_versions
from chatgauge.plans import (
    boards,
    charts,
    chat,
    consumer,
    directory,
    producer,
    quality,
    reports,
)
from chatgauge.sources.tables import read_table
from chatgauge.stores.history import HistoryTable
from tests.build import message, messages, collect_sorted_rows

LAZY_QUERIES = [
    boards.most_active,
    boards.ranked_boards,
    boards.answer_board_requests,
    boards.board_timeline,
    charts.answer_history_requests,
    charts.smoothed_activity,
    chat.audience_overlap,
    chat.channel_top_words,
    chat.flooding_users,
    consumer.long_window_status,
    directory.channels_removed,
    producer.enrich_messages,
    quality.silent_listings,
    quality.topic_health,
    reports.broadcast_report,
]


def get_formatted_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString(
            "formatted"
        )
    )


def get_plan_nodes(df: DataFrame) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", get_formatted_plan(df), re.MULTILINE)


@pytest.fixture
def nothing_is_small(settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})


@pytest.mark.usefixtures("nothing_is_small")
def test_with_total_uses_skew_join_for_hot_key(spark, settings):
    settings(
        {
            "spark.sql.shuffle.partitions": 40,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
        }
    )
    skewed_df = spark.range(60_000).selectExpr(
        "id", "if(id % 3 = 0, 0, id % 1000) AS key"
    )
    joined_df = with_total(skewed_df, skewed_df, ["key"], F.count("*"))
    assert joined_df.toArrow().num_rows == 60_000
    assert "skew=true" in get_formatted_plan(joined_df)


@pytest.mark.usefixtures("nothing_is_small")
@pytest.mark.parametrize("query", LAZY_QUERIES, ids=lambda query: query.__name__)
def test_query_uses_equi_joins_and_no_python_udfs(spark, awkward, query):
    nodes = get_plan_nodes(query(spark, str(awkward)))
    assert "Scan" in nodes
    assert not [
        node for node in nodes if re.search("Cartesian|NestedLoop|Python|Pandas", node)
    ]


def test_messages_are_hash_aggregated_before_shuffle_or_explode(spark, awkward):
    nodes = get_plan_nodes(consumer.long_window_status(spark, str(awkward)))
    first_stage = nodes[: nodes.index("Exchange")]
    assert first_stage[-1] == "HashAggregate"
    assert not {"Sort", "Expand", "Generate"} & set(first_stage)
    assert nodes.count("Exchange") == 2


def test_most_active_prunes_columns_and_pushes_down_time_filter(spark, awkward):
    plan = get_formatted_plan(boards.most_active(spark, str(awkward)))
    assert "ReadSchema: struct<ts:timestamp,channel:string>" in plan
    assert re.search(r"PushedFilters: .*LessThan\(ts,", plan)
    assert "TakeOrderedAndProject" in plan


@pytest.mark.parametrize("query", [boards.ranked_boards, boards.most_active])
def test_window_group_limit_is_applied_before_shuffle(spark, awkward, query):
    nodes = get_plan_nodes(query(spark, str(awkward)))
    assert nodes[nodes.index("WindowGroupLimit") + 1] == "Exchange"


def test_filters_do_not_duplicate_json_parsing(spark, awkward):
    assert (
        get_formatted_plan(quality.fallback_attribution(spark, str(awkward))).count(
            "parseJson"
        )
        == 1
    )
    assert (
        get_formatted_plan(directory.directory_scan(spark, str(awkward))).count(
            "from_json"
        )
        == 1
    )


@pytest.mark.usefixtures("nothing_is_small")
def test_roster_versions_shuffle_by_channel_only_once(spark, awkward):
    pages_df = read_table(spark, str(awkward), "directory_pages")
    assert (
        get_formatted_plan(build_roster_versions(read_directory(pages_df))).count(
            "hashpartitioning(channel"
        )
        == 1
    )


def test_only_day_boundary_rows_are_shuffled_twice(spark, settings):
    settings({"spark.sql.adaptive.enabled": False})
    df = spark.range(100).selectExpr("id % 3 AS key", "timestamp_seconds(id) AS ts")
    nodes = get_plan_nodes(with_adjacent_timestamps(df, ["key"], "ts"))
    assert (nodes.count("Exchange"), nodes.count("ReusedExchange")) == (2, 1)
    after_reuse = nodes[nodes.index("ReusedExchange") :]
    assert after_reuse.index("Filter") < after_reuse.index("Exchange")


def test_channel_day_pushes_down_date_filter(spark, awkward, monkeypatch):
    plans = []
    monkeypatch.setattr(
        HistoryTable, "apply_writes", lambda _, df: plans.append(get_formatted_plan(df))
    )
    charts.channel_day(spark, str(awkward), date_key="20240228")
    assert re.search(r"PushedFilters: .*EqualTo\(date_key,20240228\)", plans[0])


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    materialized_df = folders.materialize(spark.range(1))
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert materialized_df.inputFiles()
    assert all(
        checkpoint_dir.removeprefix("file:") in path
        for path in materialized_df.inputFiles()
    )


def test_max_reach_iterations_read_only_uncovered_users(spark, monkeypatch):
    row_counts = []

    def materialize_spy(df):
        materialized_df = folders.materialize(df)
        row_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(audiences, "materialize", materialize_spy)
    visits = enumerate(zip("aaaabbbcc", "123445667"))
    messages_df = messages(spark, [message(seq, seq, *visit) for seq, visit in visits])
    selected_df = audiences.select_channels_for_max_reach(messages_df, size=3)
    assert collect_sorted_rows(selected_df, "channel", "added") == [
        ("a", 4),
        ("b", 1),
        ("c", 2),
    ]
    assert row_counts == [9, 4, 1]
