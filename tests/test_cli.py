"""End-to-end CLI tests, from argument parsing to stored tables."""

from datetime import timedelta

import pytest

from chatgauge import cli
from chatgauge.functions.time import utc
from chatgauge.plans import boards
from chatgauge.schemas import (
    CHAT_LINES_SCHEMA,
    CHAT_TOPIC_SCHEMA,
    DIRECTORY_PAGES_SCHEMA,
)
from chatgauge.sources.logs import write_chat_logs
from tests.build import timestamp_at, line, page, record, collect_sorted_rows, table


@pytest.fixture
def chatgauge(spark, tmp_path_factory):
    def run_cli(*args):
        output_path = tmp_path_factory.mktemp("saved") / "rows"
        cli.execute(spark, cli.parse([*map(str, args), "--save", str(output_path)]))
        return spark.read.parquet(str(output_path)) if output_path.exists() else None

    return run_cli


@pytest.fixture
def landed(spark, tmp_path):
    """Write two directory polls and four chat lines as Parquet, and the lines also as log files."""
    polls = [page(1, 0, {"a": 500, "b": 40}), page(2, 20, {"a": 1_000})]
    table(spark, DIRECTORY_PAGES_SCHEMA, polls).write.parquet(f"{tmp_path}/pages")
    lines_df = table(
        spark,
        CHAT_LINES_SCHEMA,
        [line(1, 1), line(2, 2, "#b"), line(3, 21), line(4, 22, "#c")],
    )
    lines_df.write.parquet(f"{tmp_path}/lines")
    write_chat_logs(lines_df, f"{tmp_path}/logs")
    return tmp_path


def test_command_defaults_to_most_active():
    parsed = cli.parse(["/data", "--size", "3", "--as-of", "2024-03-01T00:00:10Z"])
    assert (parsed.run, parsed.data_dir) == (boards.most_active, "/data")
    assert (parsed.size, parsed.as_of) == (3, timestamp_at(10))


def test_queries_default_to_current_time_and_require_channel():
    start_time = utc()
    assert start_time <= cli.parse(["dashboard_view", "/data"]).as_of <= utc()
    assert cli.parse(
        ["activity_forecast", "/data"]
    ).learn_before > start_time - timedelta(days=1)
    assert cli.parse(["channel_day", "/data", "a"]).channel == "a"
    with pytest.raises(SystemExit):
        cli.parse(["channel_day", "/data"])


def test_rerun_keeps_stored_window_config_and_honours_earlier_as_of(chatgauge, landed):
    def run_as_of(second, *options):
        paths = (landed / "pages", landed / "lines", landed / "store")
        ranked_df = chatgauge(
            "run", *paths, "--as-of", timestamp_at(second).isoformat(), *options
        )
        return collect_sorted_rows(
            ranked_df.where("metric = 'activity'"), "channel", "score", "window_end"
        )

    assert run_as_of(60, "--size-s", 60, "--slide-s", 20, "--followed", 1) == [
        ("a", 2.0, timestamp_at(60))
    ]
    assert run_as_of(39, "--followed", 1) == [("a", 1.0, timestamp_at(20))]
    with pytest.raises(ValueError, match="cannot take"):
        run_as_of(60, "--size-s", 30)


def test_batch_output_can_be_read_exported_and_reset(chatgauge, landed):
    store_dir = landed / "store"
    for _ in range(2):
        chatgauge(
            "run",
            landed / "pages",
            landed / "lines",
            store_dir,
            "--as-of",
            timestamp_at(30).isoformat(),
        )
    activity_df = chatgauge("boards", store_dir, "--metric", "activity")
    assert collect_sorted_rows(activity_df, "place", "channel", "score") == [
        (1, "a", 2.0),
        (2, "b", 1.0),
    ]

    engagement_df = chatgauge(
        "chart", store_dir, "--metric", "engagement", "--day", "2024-03-01"
    )
    assert [row[::2] for row in collect_sorted_rows(engagement_df)] == [
        ("a", n) for n in (4, 4, 4, 2, 2)
    ]

    chatgauge("compact", store_dir)
    chatgauge("export", store_dir, landed / "documents")
    [document_path] = (landed / "documents/boards/metric=viewers").glob("part-*")
    expected = '{"top":[{"name":"a","value":1000.0},{"name":"b","value":40.0}]}\n'
    assert document_path.read_text() == expected

    chatgauge("reset", store_dir)
    assert chatgauge("boards", store_dir).isEmpty()
    assert chatgauge("history", store_dir, "a", "--date-key", "20240301").count() == 5


def test_live_commands_store_the_same_history_as_batch_commands(chatgauge, landed):
    pages_dir = landed / "pages"
    batch_dir = landed / "batch"
    live_dir = landed / "live"
    chatgauge(
        "produce", pages_dir, landed / "lines", f"jsonl:{batch_dir}/topic", "night"
    )
    chatgauge("consume", f"jsonl:{batch_dir}/topic", batch_dir)

    raw_dir = live_dir / "raw"
    chatgauge(
        "produce_live",
        pages_dir,
        landed / "logs",
        raw_dir,
        live_dir,
        "--json-lines",
        "--finish",
    )
    chatgauge("filter_resends", raw_dir, live_dir / "topic", live_dir)
    chatgauge("consume_live", live_dir / "topic", live_dir, "--dashboard")

    expected = collect_sorted_rows(
        chatgauge("history", batch_dir, "a", "--date-key", "20240301")
    )
    assert len(expected) == 5
    assert (
        collect_sorted_rows(
            chatgauge("history", live_dir, "a", "--date-key", "20240301")
        )
        == expected
    )
    assert (
        collect_sorted_rows(chatgauge("boards", live_dir))
        == collect_sorted_rows(chatgauge("boards", batch_dir))
        != []
    )
    assert collect_sorted_rows(
        chatgauge("follow_directory", pages_dir, live_dir), "channel"
    ) == [("a",), ("b",)]


def test_monitors_and_alerts_consume_topic_up_to_clock_time(spark, chatgauge, tmp_path):
    topic_dir = tmp_path / "topic"
    store_dir = tmp_path / "store"
    records = [record(0, 1), *(record(seq, 15) for seq in range(1, 13))]
    table(spark, CHAT_TOPIC_SCHEMA, records).write.parquet(str(topic_dir))
    chatgauge("advance_clock", store_dir, timestamp_at(130).isoformat())

    silences_df = chatgauge("monitor_live", "silences", topic_dir, store_dir)
    assert collect_sorted_rows(silences_df) == [("a", timestamp_at(15), 100, "go")]
    assert collect_sorted_rows(chatgauge("alert_live", topic_dir, store_dir)) == [
        ("a", timestamp_at(20), 12, 1 / 6)
    ]
    with pytest.raises(ValueError, match="unknown monitor"):
        chatgauge("monitor_live", "moods", topic_dir, store_dir)
