"""Tests for stored tables: idempotent reruns, late data and recovery from partial failures."""

from pathlib import Path

import pytest

from chatgauge import folders
from chatgauge.jobs import consumer
from chatgauge.jobs.exports import export_history
from chatgauge.jobs.producer import ingest_logs
from chatgauge.jobs.repair import repair_history
from chatgauge.operators.boards import scores_from_writes
from chatgauge.operators.status import Windows
from chatgauge.schemas import (
    BOARD_RESETS_SCHEMA,
    CHAT_LINES_SCHEMA,
    CHAT_TOPIC_SCHEMA,
    DIRECTORY_ENTRIES_SCHEMA,
    ROSTER_SCHEMA,
)
from chatgauge.sources.logs import write_chat_logs
from chatgauge.stores.events import EventTable, open_dead_letter_table
from chatgauge.stores.history import HistoryTable
from chatgauge.stores.layout import PartitionedTable, SnapshotTable
from chatgauge.stores.panes import PaneTable
from chatgauge.stores.reach import ReachTable
from chatgauge.stores.roster import RosterTable
from chatgauge.stores.service import ServiceTables
from tests.build import (
    timestamp_at,
    fail_once,
    line,
    message,
    messages,
    record,
    collect_sorted_rows,
    table,
    write,
    writes,
)


@pytest.fixture
def tables(spark, tmp_path):
    return ServiceTables(spark, str(tmp_path))


def get_file_mtimes(directory: Path) -> dict[Path, int]:
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }


def collect_history_counts(history: HistoryTable) -> list[tuple]:
    return collect_sorted_rows(history.read(), "date_key", "time_ms", "message_count")


def test_retention_expires_only_snapshots_from_current_run(spark, tmp_path):
    SnapshotTable(spark, str(tmp_path), "id BIGINT").write(spark.range(9))
    snapshots = SnapshotTable(spark, str(tmp_path), "id BIGINT", kept=2)
    for version in range(4):
        snapshots.write(spark.range(version), version)
    assert folders.list_partition_values(spark, str(tmp_path), "version") == [
        "0",
        "2",
        "3",
    ]
    assert (snapshots.read().count(), snapshots.read(before=2).count()) == (3, 9)


def test_highest_write_seq_wins_regardless_of_arrival_order(spark, tables):
    for batch in (
        [write(5, "a", 0, count=5)],
        [write(3, "a", 0, count=3), write(4, "a", -10)],
    ) * 2:
        tables.history.apply_writes(writes(spark, batch))
    assert collect_history_counts(tables.history) == [
        ("20240229", 86_390_000, 1),
        ("20240301", 0, 5),
    ]


def test_writes_and_lookups_access_only_matching_date_partitions(
    spark, tables, tmp_path
):
    tables.history.apply_writes(writes(spark, [write(1, "a", -10), write(2, "a", 20)]))
    mtimes_before = get_file_mtimes(tmp_path / "history/date_key=20240229")
    tables.history.apply_writes(writes(spark, [write(3, "a", 10), write(4, "b", 10)]))
    assert (
        mtimes_before == get_file_mtimes(tmp_path / "history/date_key=20240229") != {}
    )

    day_df = tables.history.channel_day("a", as_of=timestamp_at(0))
    assert [row.time_ms for row in day_df.collect()] == [10_000, 20_000]
    assert {Path(path).parent.parent.name for path in day_df.inputFiles()} == {
        "date_key=20240301"
    }


@pytest.mark.parametrize(
    "date_key", ["20240302", "", "2024-03-01", "*", "20240301/", "a:b"]
)
def test_unknown_or_malformed_date_key_returns_no_rows(spark, tables, date_key):
    tables.history.apply_writes(writes(spark, [write(1, "a", 0)]))
    assert tables.history.channel_day("a", date_key).collect() == []


def test_partition_is_compacted_at_max_parts_and_accepts_new_writes(spark, tmp_path):
    history = HistoryTable(spark, str(tmp_path), max_parts=3)
    for seq in range(1, 4):
        history.apply_writes(
            writes(spark, [write(seq, "a", 10 * (seq % 2), count=seq)])
        )
    assert len({Path(path).parent for path in history.read().inputFiles()}) == 1
    history.apply_writes(writes(spark, [write(4, "a", 0, count=4), write(1, "a", 10)]))
    assert collect_history_counts(history) == [
        ("20240301", 0, 4),
        ("20240301", 10_000, 3),
    ]


def test_only_superseded_parts_from_current_run_are_deleted_after_grace_period(
    spark, tmp_path
):
    def write_and_list_parts(history, seqs):
        for seq in seqs:
            history.apply_writes(writes(spark, [write(seq, "a", 10 * seq)]))
        part_names = folders.list_partition_values(
            spark, f"{tmp_path}/date_key=20240301", "part"
        )
        return [int(name.removesuffix("-whole")) for name in part_names]

    assert write_and_list_parts(
        HistoryTable(spark, str(tmp_path), max_parts=2), [1, 2]
    ) == [1, 2, 3]
    history = HistoryTable(spark, str(tmp_path), max_parts=2, grace_s=0)
    assert write_and_list_parts(history, [3, 4]) == [1, 2, 3, 7]
    assert history.read().count() == 4


def test_backfilled_window_supersedes_only_earlier_writes(spark, tables):
    def write_and_read_count(write_seq, count):
        tables.history.apply_writes(writes(spark, [write(write_seq, "a", 10, count)]))
        return collect_history_counts(tables.history)[0][-1]

    assert write_and_read_count(5, 9) == 9
    consumer.backfill_history(messages(spark, [message(1, 1)]), tables)
    tables.history.compact()
    assert (
        write_and_read_count(5, 9),
        write_and_read_count(4, 8),
        write_and_read_count(6, 77),
    ) == (1, 1, 77)


def test_backfill_uses_stored_window_config(spark, tmp_path):
    ServiceTables(spark, str(tmp_path), size_s=60, slide_s=60)
    tables = ServiceTables(spark, str(tmp_path))
    consumer.backfill_history(messages(spark, [message(1, 1), message(2, 59)]), tables)
    assert collect_history_counts(tables.history) == [("20240301", 60_000, 2)]


def test_repair_reassigns_invalid_records_to_their_channel_idempotently(
    spark, tmp_path
):
    tables = ServiceTables(spark, str(tmp_path), size_s=10, slide_s=10)
    records = [
        record(1, -90_000, Viewers=7),
        record(2, 1, Game=None, Viewers=8),
        record(3, 2, Viewers=None),
        record(4, 11, "b", Viewers=None),
        record(5, 12, "b"),
    ]
    records_df = table(spark, CHAT_TOPIC_SCHEMA, records)
    consumer.consume_to_history(records_df, tables)
    unaffected_mtimes = get_file_mtimes(tmp_path / "history/date_key=20240228")
    repaired_df = repair_history(records_df, tables).where("date_key = '20240301'")
    assert collect_sorted_rows(
        repaired_df, "channel", "time_ms", "message_count", "viewers", "repaired"
    ) == [
        ("Error", 20_000, 1, 0, 0),
        ("a", 10_000, 2, 7, 2),
        ("b", 20_000, 1, 100, 0),
    ]
    mtimes_before = get_file_mtimes(tmp_path)
    repair_history(records_df, tables)
    assert (
        get_file_mtimes(tmp_path) == mtimes_before
        and unaffected_mtimes.items() < mtimes_before.items()
    )


def test_backfill_can_be_retried_after_failure_between_partitions(
    spark, tables, tmp_path, monkeypatch
):
    existing_rows = [write(1, "a", -200_000, count=9), write(2, "a", 0, count=9)]
    tables.history.apply_writes(writes(spark, existing_rows))
    unaffected_mtimes = get_file_mtimes(tmp_path / "history/date_key=20240227")
    archive_df = messages(spark, [message(1, -15)])

    fail_once(monkeypatch, folders, "move")
    with pytest.raises(RuntimeError, match="on purpose"):
        consumer.backfill_history(archive_df, tables)
    consumer.backfill_history(archive_df, tables)

    assert [count for *_, count in collect_history_counts(tables.history)] == [
        9,
        1,
        1,
        1,
    ]
    assert (
        unaffected_mtimes
        == get_file_mtimes(tmp_path / "history/date_key=20240227")
        != {}
    )


def test_backfill_writes_only_complete_windows_in_requested_range(spark, tables):
    tables.history.apply_writes(
        writes(spark, [write(n, "a", n, count=9) for n in (30, 40, 60)])
    )
    archive_df = messages(
        spark, [message(event_s, event_s) for event_s in range(0, 100, 5)]
    )
    merged_df = consumer.backfill_history(
        archive_df, tables, first_end=timestamp_at(40), last_end=timestamp_at(50)
    )
    assert collect_sorted_rows(merged_df, "time_ms", "message_count", "outcome") == [
        (30_000, 9, "kept"),
        (40_000, 6, "replaced"),
        (50_000, 6, "inserted"),
        (60_000, 9, "kept"),
    ]
    assert collect_sorted_rows(tables.history.read()) == collect_sorted_rows(
        merged_df.drop("outcome")
    )


def test_cluster_write_avoids_small_files_in_date_partitions(
    spark, tables, settings, monkeypatch
):
    settings({"spark.sql.shuffle.partitions": 6})
    settings({"spark.sql.adaptive.coalescePartitions.enabled": False})
    monkeypatch.setattr(folders, "is_cluster", lambda _: True)
    tables.history.apply_writes(
        writes(spark, [write(n, "a", 10 * n) for n in range(-30, 30)])
    )
    assert (tables.history.read().count(), len(tables.history.read().inputFiles())) == (
        60,
        2,
    )


def test_consume_to_history_is_idempotent(spark, tables, tmp_path):
    # The second and third payloads are intentionally malformed.
    records_df = table(
        spark,
        CHAT_TOPIC_SCHEMA,
        [record(1, -15), (2, timestamp_at(1), None), (3, timestamp_at(2), '{"Chan')],
    )
    assert consumer.consume_to_history(records_df, tables).count() == 3
    mtimes_before = get_file_mtimes(tmp_path)
    consumer.consume_to_history(records_df, tables)
    assert get_file_mtimes(tmp_path) == mtimes_before
    assert collect_sorted_rows(tables.rejects.read(), "seq", "payload") == [
        (2, None),
        (3, '{"Chan'),
    ]


def test_score_upsert_ignores_stale_updates_and_is_idempotent(spark, tables):
    existing_df = scores_from_writes(
        writes(spark, [write(1, "a", 500, 9), write(2, "b", 10, 9)])
    )
    records_df = table(
        spark,
        CHAT_TOPIC_SCHEMA,
        [record(n, 1, channel) for n, channel in enumerate("abc")],
    )
    merged_df = consumer.consume_to_scores(
        records_df, tables, timestamp_at(10), existing_df
    )
    assert collect_sorted_rows(merged_df, "channel", "activity_score", "outcome") == [
        ("a", 9.0, "kept"),
        ("b", 1.0, "replaced"),
        ("c", 1.0, "inserted"),
    ]
    consumer.consume_to_scores(records_df, tables, timestamp_at(10), existing_df)
    assert collect_sorted_rows(tables.scores.read()) == collect_sorted_rows(
        merged_df.drop("outcome")
    )


def test_reset_clears_leaderboards_until_later_windows_arrive(spark, tables):
    def upsert_history_and_scores(*rows):
        tables.history.apply_writes(writes(spark, rows))
        tables.scores.upsert(scores_from_writes(writes(spark, rows)))

    upsert_history_and_scores(write(1, "a", 10), write(2, "b", 20))
    tables.scores.reset(table(spark, BOARD_RESETS_SCHEMA, [(timestamp_at(20),)]))
    tables.scores.reset(table(spark, BOARD_RESETS_SCHEMA, [(timestamp_at(0),)]))
    assert tables.scores.boards().isEmpty()
    upsert_history_and_scores(write(3, "late", 20), write(4, "a", 30))
    assert collect_sorted_rows(tables.scores.read(), "channel", "window_end") == [
        ("a", timestamp_at(30))
    ]
    assert tables.history.read().count() == 4


def test_incremental_roster_upsert_is_idempotent(spark, tmp_path):
    initial_df = table(
        spark, ROSTER_SCHEMA, [("a", 1, "go", 5), ("gone", 2, None, None)]
    )
    earlier_poll = [
        (timestamp_at(0), 0, "a", 10, "go", 5),
        (timestamp_at(0), 1, "b", 3, "go", 0),
    ]
    later_poll = [
        (timestamp_at(20), 0, "a", 20, "go", 5),
        (timestamp_at(20), 7, "a", 21, None, None),
    ]
    roster = RosterTable(spark, str(tmp_path))
    for entries in (earlier_poll, later_poll, earlier_poll):
        roster.start_from(initial_df)
        roster.upsert(table(spark, DIRECTORY_ENTRIES_SCHEMA, entries))
    assert collect_sorted_rows(roster.read()) == [
        ("a", 21, None, None, timestamp_at(20)),
        ("b", 3, "go", 0, timestamp_at(0)),
        ("gone", 2, None, None, None),
    ]


def test_reingesting_logs_appends_only_new_lines(spark, tmp_path):
    logs_dir = str(tmp_path / "logs")
    landing_dir = tmp_path / "landed"
    write_chat_logs(
        table(spark, CHAT_LINES_SCHEMA, [line(1, -1), line(1, -1), line(3, 1)]),
        logs_dir,
    )
    ingest_logs(spark, logs_dir, str(landing_dir))
    mtimes_before = get_file_mtimes(landing_dir)
    ingest_logs(spark, logs_dir, str(landing_dir))
    assert get_file_mtimes(landing_dir) == mtimes_before

    write_chat_logs(
        table(spark, CHAT_LINES_SCHEMA, [line(2, -0.000001), line(3, 1)]), logs_dir
    )
    assert collect_sorted_rows(
        ingest_logs(spark, logs_dir, str(landing_dir)), "seq", "ts", "date_key"
    ) == [
        (1, timestamp_at(-1), "20240229"),
        (2, timestamp_at(-0.000001), "20240229"),
        (3, timestamp_at(1), "20240301"),
    ]


def test_malformed_log_line_is_dead_lettered_once(spark, tmp_path):
    write_chat_logs(table(spark, CHAT_LINES_SCHEMA, [line(1, 0)]), f"{tmp_path}/logs")
    # This line is intentionally truncated.
    (tmp_path / "logs/cut.json").write_text('{"seq": 2, "ts\n\n')
    for _ in range(2):
        assert collect_sorted_rows(
            ingest_logs(spark, f"{tmp_path}/logs", f"{tmp_path}/landed"), "seq"
        ) == [(1,)]
    dead_letter_table = open_dead_letter_table(spark, f"{tmp_path}/landed/_rejects")
    assert collect_sorted_rows(dead_letter_table.read(), "payload") == [
        ('{"seq": 2, "ts',)
    ]


def test_deduplication_prunes_parts_by_seq_range(spark, tmp_path):
    events = EventTable(spark, str(tmp_path), CHAT_LINES_SCHEMA)
    for seqs in ([-9], [-5, -4], [1, 2], [2, 7], [], [-9, -5, 1]):
        events.add(table(spark, CHAT_LINES_SCHEMA, [line(seq, 0) for seq in seqs]))
    assert collect_sorted_rows(events.read(), "seq") == [
        (-9,),
        (-5,),
        (-4,),
        (1,),
        (2,),
        (7,),
    ]
    stored_seqs_df = events.stored_numbers(["20240301"], 3, 9)
    assert collect_sorted_rows(stored_seqs_df) == [(7,)]
    assert len({Path(path).parent for path in stored_seqs_df.inputFiles()}) == 2


def test_daily_sketches_merge_and_reprocessing_is_idempotent(spark, tmp_path):
    reach = ReachTable(spark, str(tmp_path))
    first_day = [message(n, -1, f"c{n % 3}", f"user{n}") for n in range(40_000)]
    second_day = [message(n, 1, "c0", f"user{n}") for n in range(20_000, 60_000)]
    for day in (first_day, second_day, first_day):
        reach.summarize(messages(spark, day))
    overall = reach.estimates().where("grain = 'all'").first()
    assert overall.message_count == 80_000
    assert overall.chatters == pytest.approx(60_000, rel=0.05)


def test_export_history_writes_json_lines_partitioned_by_date(spark, tmp_path):
    history_df = writes(
        spark, [write(1, "a", 20, 3, 7, 4), write(2, "a", 10), write(3, "a", -10)]
    )
    export_history(history_df, str(tmp_path / "out"))
    assert "".join(
        p.read_text() for p in (tmp_path / "out/date_key=20240301").glob("part-*")
    ) == (
        '{"channelName":"a","channelViews":['
        '{"date":"20240301","count":1,"time":10000,"viewers":100,"messageLength":1},'
        '{"date":"20240301","count":3,"time":20000,"viewers":7,"messageLength":4}]}\n'
    )


def list_parts(table_dir: Path) -> list[str]:
    return [part.name for part in sorted(table_dir.glob("stretch=*/part=*"))]


def test_idle_pane_partition_is_compacted_and_accepts_late_messages(spark, tmp_path):
    panes = PaneTable(spark, str(tmp_path), Windows(10, 10), idle_steps=1)
    for step, event_s in [(8, 1), (9, 2), (10, 601)]:
        panes.add(messages(spark, [message(step, event_s)]), step)
    assert list_parts(tmp_path) == ["part=9-whole", "part=10"]

    affected = panes.add(messages(spark, [message(11, 3)]), 11)
    closed_until_s = int(timestamp_at(600).timestamp())
    corrected_df = panes.changed_windows(closed_until_s, closed_until_s, 11, affected)
    assert collect_sorted_rows(corrected_df, "window_end", "message_count") == [
        (timestamp_at(10), 3)
    ]


def test_panes_are_not_double_counted_after_interrupted_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(PartitionedTable, "retire", lambda self, parts: None)
    panes = PaneTable(spark, str(tmp_path), Windows(10, 10), idle_steps=1)
    for step, event_s in enumerate([1, 2, 601]):
        panes.add(messages(spark, [message(step, event_s)]), step)

    restarted_panes = PaneTable(spark, str(tmp_path), Windows(10, 10), idle_steps=1)
    restarted_panes.add(messages(spark, [message(2, 601)]), 2)
    assert list_parts(tmp_path) == ["part=0", "part=1", "part=1-whole", "part=2"]
    status_df = restarted_panes.changed_windows(
        None, int(timestamp_at(610).timestamp())
    )
    assert collect_sorted_rows(status_df, "window_end", "message_count") == [
        (timestamp_at(10), 2),
        (timestamp_at(610), 1),
    ]
