"""Test topic record encoding and decoding. Both valid and malformed payloads are synthetic."""

import json

from hypothesis import given, settings
from hypothesis import strategies as st

from chatgauge.operators.envelope import decode, encode, rejected, get_malformed_records
from chatgauge.schemas import CHAT_TOPIC_SCHEMA
from tests.build import (
    timestamp_at,
    message,
    messages,
    record,
    collect_sorted_rows,
    table,
)

ESCAPE_LOOKALIKES = st.sampled_from('\\"u001FAB\x0b\x1f\x01')
TEXT = st.text(st.characters(codec="utf-8") | ESCAPE_LOOKALIKES, max_size=12)


def decoded(spark, records, *columns):
    return [
        row[1:]
        for row in collect_sorted_rows(
            decode(table(spark, CHAT_TOPIC_SCHEMA, records)), "seq", *columns
        )
    ]


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(st.tuples(TEXT, st.none() | TEXT, TEXT), min_size=30))
def test_messages_round_trip_through_canonical_json(spark, samples):
    messages_df = messages(
        spark, [message(seq, 1.25, *sample) for seq, sample in enumerate(samples)]
    )
    encoded_df = encode(messages_df)
    for _, payload in collect_sorted_rows(encoded_df, "seq", "payload"):
        fields = json.loads(payload)
        assert list(fields) == [
            "Time",
            "Channel",
            "User",
            "Message",
            "Viewers",
            "Game",
            "Delay",
        ]
        assert payload == json.dumps(fields, ensure_ascii=False, separators=(",", ":"))
    assert collect_sorted_rows(
        decode(encoded_df), *messages_df.columns
    ) == collect_sorted_rows(messages_df)


def test_viewers_field_accepts_numbers_and_integer_strings(spark):
    cases = {
        "12": 12,
        "+12": 12,
        "-7": -7,
        12.9: 12,
        -12.9: -12,
        2**31 - 0.5: 2**31 - 1,
    }
    records = [record(seq, 0, Viewers=value) for seq, value in enumerate(cases)]
    assert decoded(spark, records, "outcome", "viewers") == [
        ("ok", n) for n in cases.values()
    ]


def test_invalid_required_field_yields_fallback_row(spark):
    invalid_fields = [
        {"Viewers": value} for value in ("12.9", " 12", "", True, None, 2**31, [1])
    ]
    invalid_fields += [
        {"Game": None},
        {"Game": 7},
        {"Channel": True},
        {"Message": ["hi"]},
    ]
    records = [
        record(seq, 3, lag_s=2, **override)
        for seq, override in enumerate(invalid_fields)
    ]
    columns = (
        "outcome",
        "ts",
        "channel",
        "user_name",
        "message",
        "viewers",
        "game",
        "delay",
    )
    fallback_row = ("fallback", timestamp_at(3), "Error", None, "", 0, "Error", None)
    assert decoded(spark, records, *columns) == [fallback_row] * len(invalid_fields)


def test_strings_resembling_other_json_types_decode_as_strings(spark):
    texts = ["12", "-1", "true", "false", "null", "Infinity", "[1]", '{"a":1}', ""]
    records = [record(seq, 0, Message=text) for seq, text in enumerate(texts)]
    assert decoded(spark, records, "outcome", "message") == [
        ("ok", text) for text in texts
    ]


def test_invalid_optional_fields_become_null_and_invalid_time_uses_arrival_time(spark):
    input_record = record(
        0, 3, lag_s=2, Time="2024-02-30T00:00:00.000Z", User=5, Delay="5"
    )
    actual = decoded(spark, [input_record], "outcome", "ts", "user_name", "delay")
    assert actual == [("ok", timestamp_at(5), None, None)]


def test_anything_but_a_single_strict_json_object_is_rejected_with_its_payload(spark):
    valid_json = record(0, 0)[2]
    payloads = [
        None,
        "",
        "null",
        "[1]",
        f"[{valid_json}]",
        valid_json[:-1],
        valid_json + "x",
        valid_json + valid_json,
    ]
    payloads += [
        f"{valid_json},{valid_json}",
        valid_json + "]",
        valid_json.replace('"', "'"),
        valid_json[:-1] + ',"Game":"x"}',
    ]
    records = [(seq, timestamp_at(0), payload) for seq, payload in enumerate(payloads)]
    expected = [("rejected", None, None, payload) for payload in payloads]
    assert decoded(spark, records, "outcome", "ts", "channel", "payload") == expected


def test_compact_json_decodes_identically_with_leading_whitespace(spark):
    valid_json = json.dumps(json.loads(record(0, 0)[2]), separators=(",", ":"))
    texts = [
        '"\\"\\\\"',
        '"\\u00e9\\ud83d\\ude00\\/"',
        '"\\x"',
        '"\\u12"',
        '"a\tb"',
        '"\\"',
    ]
    texts += ["null", "7", '"a","Message":"b"', json.dumps('"\n' * 20_000)]
    numbers = [0, "-0", -5, "007", 1.0, "1e2", 10**9 - 1, 2**31 - 1, 2**31, "null"]
    payloads = [
        valid_json,
        valid_json + "\n",
        valid_json + "}",
        *(valid_json.replace('"hi"', text) for text in texts),
    ]
    payloads += [
        valid_json.replace(":100,", f":{n},").replace(":0}", f":{n}}}") for n in numbers
    ]

    compact_records = [
        (seq, timestamp_at(0), payload) for seq, payload in enumerate(payloads)
    ]
    padded_records = [
        (seq, arrival_ts, f" {payload}") for seq, arrival_ts, payload in compact_records
    ]
    columns = (
        "outcome",
        "ts",
        "channel",
        "user_name",
        "message",
        "viewers",
        "game",
        "delay",
    )
    assert decoded(spark, compact_records, *columns) == decoded(
        spark, padded_records, *columns
    )
    records_df = table(
        spark, CHAT_TOPIC_SCHEMA, [*compact_records, (-1, timestamp_at(0), None)]
    )
    assert collect_sorted_rows(
        get_malformed_records(records_df)
    ) == collect_sorted_rows(rejected(decode(records_df)))
