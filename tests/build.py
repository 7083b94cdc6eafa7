"""Helpers for building small test inputs. All names and chat messages in the tests are synthetic."""

import json
import time
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession

from chatgauge import schemas
from chatgauge.sources.tables import stream_folder
from tests.awkward import make_arrow_table

MIDNIGHT = datetime(2024, 3, 1, tzinfo=timezone.utc)


def timestamp_at(seconds: float) -> datetime:
    """Return the timestamp `seconds` after 2024-03-01 00:00:00 UTC."""
    return MIDNIGHT + timedelta(seconds=seconds)


def table(spark: SparkSession, schema: str, rows) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows))


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect `columns` (all by default) as tuples in ascending order, with timestamps in UTC."""
    selected = df.select(*columns or df.columns).toArrow()
    sorted_table = selected.sort_by(
        [(name, "ascending") for name in selected.column_names]
    )
    return list(zip(*(column.to_pylist() for column in sorted_table.columns)))


def message(
    seq, sent_s, channel="a", user="u", text="hi", viewers=100, game="go", lag_s=0.0
):
    return (
        seq,
        timestamp_at(sent_s),
        timestamp_at(sent_s + lag_s),
        channel,
        user,
        text,
        viewers,
        game,
        None,
    )


def messages(spark: SparkSession, rows) -> DataFrame:
    return table(spark, schemas.CHAT_MESSAGES_SCHEMA, rows)


def write(write_seq, channel, end_s, count=1, viewers=100, tokens=1, game="go"):
    time_ms = end_s % 86_400 * 1_000
    return (
        channel,
        timestamp_at(end_s).strftime("%Y%m%d"),
        time_ms,
        count,
        viewers,
        game,
        tokens,
        write_seq,
    )


def writes(spark: SparkSession, rows) -> DataFrame:
    return table(spark, schemas.STATUS_HISTORY_SCHEMA, rows)


def page(page_id, poll_s, viewers_by_channel, offset=0):
    streams = [
        {"channel": {"name": channel}, "viewers": viewers, "game": "go"}
        for channel, viewers in viewers_by_channel.items()
    ]
    return page_id, timestamp_at(poll_s), offset, json.dumps({"streams": streams})


def line(seq, received_s, target="#a"):
    return seq, timestamp_at(received_s), "u", target, f"line {seq}"


def record(seq, sent_s, channel="a", lag_s=0.0, **overrides):
    sent_iso = (
        timestamp_at(sent_s).isoformat(timespec="milliseconds").replace("+00:00", "Z")
    )
    defaults = {
        "Time": sent_iso,
        "Channel": channel,
        "User": "u",
        "Message": "hi",
        "Viewers": 100,
    }
    return (
        seq,
        timestamp_at(sent_s + lag_s),
        json.dumps({**defaults, "Game": "go", "Delay": 0, **overrides}),
    )


class StreamInputFolder:
    """A streaming source directory that tests can append rows to."""

    def __init__(self, spark: SparkSession, folder, schema: str) -> None:
        self._spark = spark
        self._folder = str(folder)
        self._schema = schema
        self.stream = stream_folder(spark, self._folder, schema)

    def deliver(self, *rows) -> DataFrame:
        batch_df = table(self._spark, self._schema, rows).coalesce(1)
        batch_df.write.mode("append").parquet(self._folder)
        return self.stream


def eventually(condition, timeout_s: float = 300):
    """Poll `condition` until it is truthy or the timeout expires, and return its last result."""
    deadline = time.monotonic() + timeout_s
    while not (result := condition()) and time.monotonic() < deadline:
        time.sleep(0.3)
    return result


def fail_once(monkeypatch, target, method_name: str) -> None:
    """Patch a method to raise after its next call completes, simulating a crash before commit."""
    original = getattr(target, method_name)

    def call_then_raise(*args, **kwargs):
        monkeypatch.setattr(target, method_name, original)
        original(*args, **kwargs)
        raise RuntimeError("stopped on purpose")

    monkeypatch.setattr(target, method_name, call_then_raise)
