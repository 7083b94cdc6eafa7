"""Tests for chat message reconstruction and template rendering. All turns are synthetic."""

import hashlib
import random

import pytest

from chatgauge.llm.chat_format import (
    ChatTemplate,
    turns_to_events,
    reconstruct_messages,
    format_conversations,
    format_parts,
    compute_conversation_digests,
)
from tests.llm.corpus import make_df, generate_prose, with_clashing_columns

EVENTS_SCHEMA = (
    "conv_id BIGINT, turn BIGINT, seq BIGINT, kind STRING, role STRING, text STRING"
)
TURNS_SCHEMA = "conv_id BIGINT, turn BIGINT, role STRING, text STRING"

# Each case pairs one turn's (seq, kind, text) events with the expected final messages.
EVENT_LOG_CASES = [
    (
        [(1, "message", "He"), (2, "delta", "l"), (3, "delta", "l"), (4, "delta", "o")],
        ["Hello"],
    ),
    (
        [
            (1, "message", "a"),
            (1, "message", "a"),
            (2, "delta", "b"),
            (2, "delta", "b"),
        ],
        ["ab"],
    ),
    ([(1, "message", "tpyo"), (2, "edit", "typo"), (3, "delta", " late")], ["typo"]),
    (
        [
            (1, "message", ""),
            (2, "delta", "x"),
            (3, "regenerate", None),
            (4, "delta", "y"),
        ],
        ["y"],
    ),
    (
        [
            (1, "message", "a"),
            (2, "edit", "b"),
            (3, "regenerate", "c"),
            (4, "delta", "d"),
        ],
        ["cd"],
    ),
    ([(1, "message", "oops"), (2, "delete", None), (3, "delta", "late")], []),
    ([(1, "message", "a"), (2, "delete", None), (3, "edit", "back")], ["back"]),
    ([(1, "message", "a"), (2, "message", "b"), (3, "delta", "c")], ["a", "bc"]),
    ([(5, "delta", "no "), (6, "delta", None), (7, "delta", "start")], ["no start"]),
    (
        [(1, "delta", "z"), (1, "delta", "y"), (1, None, "x"), (None, "delta", "!")],
        ["xyz!"],
    ),
    ([(1, "message", "a"), (2, "typing", "...")], ["a"]),
]


def whole(spark, turns, template=ChatTemplate(), turns_per_part=3):
    events_df = turns_to_events(
        with_clashing_columns(make_df(spark, TURNS_SCHEMA, turns))
    )
    return format_conversations(events_df, template, turns_per_part)


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_reconstructs_messages_from_out_of_order_events(spark):
    events = [
        (1, turn, seq, kind, "assistant" if i == 0 or kind == "message" else None, text)
        for turn, (event_log, _) in enumerate(EVENT_LOG_CASES)
        for i, (seq, kind, text) in enumerate(event_log)
    ]
    random.Random(0).shuffle(events)
    messages_df = reconstruct_messages(
        with_clashing_columns(make_df(spark, EVENTS_SCHEMA, events)), turns_per_part=4
    )
    assert messages_df.orderBy("turn", "message").select(
        "turn", "role", "text"
    ).collect() == [
        (turn, "assistant", text)
        for turn, (_, texts) in enumerate(EVENT_LOG_CASES)
        for text in texts
    ]


def test_turns_are_delimited_and_loss_spans_cover_only_assistant_text(spark):
    turns = [(n, turn, "assistant", r"é\ </turn>") for n, turn in enumerate([1, 5])]
    turns += [(0, 0, "user", "Hi"), (1, 0, "user", "Hi")]
    single_part, multi_part = whole(spark, turns).collect()
    assert single_part[1:] == multi_part[1:]
    assert (
        single_part.text
        == "<turn>user<text>Hi</turn>\n<turn>assistant<text>é\\\\ <\\/turn></turn>\n"
    )
    assert [single_part.text[start:end] for start, end in single_part.loss_spans] == [
        r"é\\ <\/turn>"
    ]


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("<|go|>", "[say]", "<|stop|>", "user")]
)
def test_text_containing_template_markers_round_trips(spark, template):
    rng = random.Random(1)
    markers = [template.start, template.body, template.end]
    fragments = [
        *markers,
        *(m[0] for m in markers),
        *(m[1:] for m in markers),
        "\\",
        "\n",
        "$1",
        "😀",
    ]

    def generate_text():
        return "".join(rng.choices(fragments, k=rng.randrange(7)))

    turns = [
        (
            *divmod(n, 8),
            rng.choice(["user", "assistant", generate_text()]),
            generate_text(),
        )
        for n in range(400)
    ]
    rendered_df = whole(spark, turns, template)
    assert all(
        row.text.count(marker) == 8
        for row in rendered_df.collect()
        for marker in markers
    )
    for row in compute_conversation_digests(rendered_df, template).collect():
        messages = [turn[2:] for turn in turns if turn[0] == row.conv_id]
        loss_text = "".join(
            text for role, text in messages if role == template.trained_role
        )
        assert row.turns_sha256 == sha256(
            "".join(f"{role}\n{text}\n" for role, text in messages)
        )
        assert (row.n_turns, row.loss_chars, row.loss_sha256) == (
            8,
            len(loss_text),
            sha256(loss_text),
        )


def test_preserves_turns_with_nulls_ties_duplicates_and_long_text(spark):
    long_text = generate_prose(0, 100_000)
    turns = [
        (None, None, "user", "last"),
        (None, 1, "user", "b"),
        (None, 1, "user", "a"),
        (None, 1, "user", "a"),
        (None, -4, None, None),
        (None, 2**62, "assistant", long_text),
    ]
    (digest,) = compute_conversation_digests(whole(spark, turns)).collect()
    transcript = f"\n\nuser\na\nuser\na\nuser\nb\nassistant\n{long_text}\nuser\nlast\n"
    assert digest[:5] == (
        None,
        6,
        sha256(transcript),
        len(long_text),
        sha256(long_text),
    )


def test_large_conversation_is_rendered_in_parts_with_one_shuffle(spark):
    turns_df = make_df(
        spark,
        TURNS_SCHEMA,
        ((1, turn, "assistant", str(turn)) for turn in range(20_000)),
    )
    parts_df = format_parts(turns_to_events(turns_df))
    assert (
        parts_df._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    )
    assert max(len(row.loss_spans) for row in parts_df.collect()) == 256
    digest = compute_conversation_digests(
        format_conversations(turns_to_events(turns_df))
    ).first()
    assert digest.loss_sha256 == sha256("".join(map(str, range(20_000))))


def test_empty_input_returns_no_conversations(spark):
    assert compute_conversation_digests(whole(spark, [])).collect() == []


@pytest.mark.parametrize("markers", ["< <b> <c>", "<a> <a>b <c>", "## <b> <c>"])
def test_rejects_ambiguous_template_markers(markers):
    with pytest.raises(ValueError):
        ChatTemplate(*markers.split())
