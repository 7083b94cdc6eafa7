"""Example-based and property-based tests for column expressions."""

import re
from datetime import datetime, timezone

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chatgauge.functions import metrics, text, time
from tests.build import timestamp_at, collect_sorted_rows, table


def test_token_count_includes_leading_but_not_trailing_empty_token(spark):
    expected = {
        "": 1,
        "   ": 0,
        "a b": 2,
        " a": 2,
        "a ": 1,
        "  a  b  ": 3,
        "a\tb\nc": 3,
    }
    expected |= {" ": 0, "a\x0bb": 2, "a\xa0b": 1, "a\u3000b": 1, "a\x1fb": 1}
    messages_df = table(spark, "message STRING", [(message,) for message in expected])
    assert (
        dict(
            collect_sorted_rows(
                messages_df.withColumn("tokens", text.token_count("message"))
            )
        )
        == expected
    )


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(
        st.text(" \t\n\v\f\r\x85aé😀", min_size=1, max_size=6), min_size=50, unique=True
    )
)
def test_token_count_matches_whitespace_split(spark, samples):
    def count_tokens(message: str) -> int:
        trimmed = message.rstrip(" \t\n\v\f\r")
        return len(re.split(r"[\t-\r ]+", trimmed)) if trimmed else 0

    messages_df = table(spark, "message STRING", [(message,) for message in samples])
    actual = dict(
        collect_sorted_rows(
            messages_df.withColumn("tokens", text.token_count("message"))
        )
    )
    assert actual == {message: count_tokens(message) for message in samples}


def test_channel_name_strips_first_character_of_target(spark):
    expected = {
        "#abc": "abc",
        "abc": "bc",
        "😀abc": "abc",
        " #a": "#a",
        "#": "",
        "": "",
        None: None,
    }
    targets_df = table(spark, "target STRING", [(target,) for target in expected])
    assert (
        dict(
            collect_sorted_rows(
                targets_df.withColumn("name", text.channel_name("target"))
            )
        )
        == expected
    )


@pytest.mark.parametrize(
    ("count", "viewers", "tokens", "expected"),
    [
        (7, 35, 7, (35.0, 7.0, 399.0, 1.0)),
        (2, 0, 7, (0.0, 2.0, float("inf"), 3.0)),
        (1, -3000, 0, (-3000.0, 1.0, -1.0, 0.0)),
        (10**18, 1, 0, (1.0, 1e18, 2e21, 0.0)),
    ],
)
def test_scores(spark, count, viewers, tokens, expected):
    schema = "message_count BIGINT, viewers INT, token_count BIGINT"
    status_df = table(spark, schema, [(count, viewers, tokens)])
    assert collect_sorted_rows(status_df.select(*metrics.scores())) == [expected]


def test_unknown_metric_raises_value_error(spark):
    with pytest.raises(ValueError, match="unknown metric"):
        metrics.score("loudness")


@pytest.mark.parametrize(
    ("moment", "expected"),
    [
        (timestamp_at(0), ("20240301", 0, "2024-03-01T00:00:00.000Z")),
        (timestamp_at(-0.000001), ("20240229", 86_399_999, "2024-02-29T23:59:59.999Z")),
        (
            timestamp_at(13 * 3_600),
            ("20240301", 46_800_000, "2024-03-01T13:00:00.000Z"),
        ),
        # This wall-clock time falls in the session time zone's daylight saving gap.
        (
            timestamp_at(9 * 86_400 + 9_000),
            ("20240310", 9_000_000, "2024-03-10T02:30:00.000Z"),
        ),
        (
            datetime(1969, 12, 31, 23, 59, 59, 999_500, timezone.utc),
            ("19691231", 86_399_999, "1969-12-31T23:59:59.999Z"),
        ),
    ],
)
def test_timestamps_round_trip_through_utc_history_key(spark, moment, expected):
    parts_df = table(spark, "ts TIMESTAMP", [(moment,)]).select(
        time.date_key("ts").alias("date_key"),
        time.time_ms("ts").alias("time_ms"),
        time.iso_time("ts").alias("iso_time"),
    )
    truncated_ts = moment.replace(microsecond=moment.microsecond // 1_000 * 1_000)
    assert collect_sorted_rows(parts_df.withColumn("ts", time.from_history_key())) == [
        (*expected, truncated_ts)
    ]


def test_utc_treats_naive_datetimes_as_utc_and_defaults_to_now():
    assert time.utc(datetime(2024, 3, 1)) == timestamp_at(0)
    assert (
        time.utc_date_key(datetime.fromisoformat("2024-03-01T00:30+01:00"))
        == "20240229"
    )
    assert abs(time.utc() - datetime.now(timezone.utc)).total_seconds() < 5
