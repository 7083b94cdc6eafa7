"""Chat formatting: rebuild conversations from their event logs and render them for training.

Each event has a `conv_id`, a `turn` number, a log sequence number `seq`, a `role`, a `text` and
a `kind`:

- `message` starts a new message in its turn;
- `delta` appends streamed text to the turn's latest message;
- `regenerate` discards that message's text and restarts the stream;
- `edit` sets its final text, and `delete` removes it; deltas after either are ignored.

Events are shuffled once, by conversation and turn range, so a very large conversation is spread
across many tasks and output in parts. Everything here runs in the JVM.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatgauge.folders import materialize
from chatgauge.llm.columns import let, null_to_empty, array_scan, extract_spans, span
from chatgauge.llm.frames import filter_by_key

# Events with the same `seq` are applied in this order.
EVENT_KINDS = ("message", "regenerate", "delta", "edit", "delete")
TURNS_PER_PART = 256

_PART_KEYS = ("conv_id", "part")


def _quote_regex(text: str) -> str:
    return rf"\Q{text}\E"


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as `start`, its role, `body`, its text, `end` and a newline.

    Roles and texts are escaped by inserting a backslash after every backslash and after the first
    character of every marker. This is reversible and keeps tokenizers from reading content as a
    marker.
    """

    start: str = "<turn>"
    body: str = "<text>"
    end: str = "</turn>"
    trained_role: str = "assistant"

    def __post_init__(self) -> None:
        markers = (self.start, self.body, self.end)
        suffixes = "".join(marker[1:] for marker in markers)
        is_ambiguous = (
            sum(marker.startswith(prefix) for marker in markers for prefix in markers)
            > 3
        )
        if is_ambiguous or any(
            len(m) < 2 or "\\" in m or m[0] in suffixes for m in markers
        ):
            raise ValueError(
                "markers need two characters or more, no backslash, and a first character that "
                "occurs nowhere else in them; none may begin with another"
            )

    def escape(self, text: Column) -> Column:
        """Escape template markers and backslashes in `text`."""
        markers = (self.start, self.body, self.end)
        marker_start_pattern = "|".join(
            f"{_quote_regex(m[0])}(?={_quote_regex(m[1:])})" for m in markers
        )
        return F.regexp_replace(text, rf"\\|{marker_start_pattern}", r"$0\\")

    def unescape(self, text: Column) -> Column:
        """Reverse `escape` to recover the original text."""
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")

    def parse(self, formatted: Column) -> Column:
        """Parse rendered text into an array of turns with their original `role` and `text`."""

        def parse_turn(fields: Column) -> Column:
            role = self.unescape(F.substr(fields[0], F.lit(len(self.start) + 1)))
            return F.struct(role.alias("role"), self.unescape(fields[1]).alias("text"))

        turns = F.array_remove(F.split(formatted, _quote_regex(self.end + "\n")), "")
        return F.transform(
            turns, lambda text: let(F.split(text, _quote_regex(self.body)), parse_turn)
        )


def turns_to_events(turns: DataFrame) -> DataFrame:
    """Convert each completed turn (`conv_id`, `turn`, `role`, `text`) to a `message` event."""
    null_seq = F.lit(None).cast("bigint").alias("seq")
    return turns.select(
        "conv_id", "turn", null_seq, F.lit("message").alias("kind"), "role", "text"
    )


def _part_index(turns_per_part: int) -> Column:
    return F.floor(F.col("turn") / turns_per_part).alias("part")


def _deduplicate_and_order_events(events: DataFrame, turns_per_part: int) -> DataFrame:
    """Drop redelivered events and assign `step` and `message` numbers within each turn."""
    kind = F.coalesce("kind", F.lit("message"))
    normalized = events.where(kind.isin(*EVENT_KINDS)).select(
        "conv_id",
        _part_index(turns_per_part),
        "turn",
        "seq",
        kind.alias("kind"),
        F.array_position(F.lit(list(EVENT_KINDS)), kind).alias("precedence"),
        null_to_empty("role").alias("role"),
        null_to_empty("text").alias("text"),
    )
    turn_window = Window.partitionBy(*_PART_KEYS, "turn").orderBy(
        F.asc_nulls_last("seq"), "precedence", "role", "text"
    )
    event = F.struct("seq", "kind", "role", "text")
    is_redelivered = F.col("seq").isNotNull() & event.eqNullSafe(
        F.lag(event).over(turn_window)
    )
    running_window = turn_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        normalized.repartition(*_PART_KEYS)
        .withColumn("is_redelivered", is_redelivered)
        .where("NOT is_redelivered")
        .select(
            "*",
            F.row_number().over(turn_window).alias("step"),
            F.count_if(F.col("kind") == "message")
            .over(running_window)
            .alias("message"),
        )
    )


def reconstruct_messages(
    events: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Replay an event log into messages: `conv_id`, `part`, `turn`, `message`, `role` and `text`.

    Null roles and texts are treated as empty, a null kind defaults to `message`, and unknown kinds
    are ignored. Events with a null `seq` are applied last. Ties are broken by kind, role and text.
    Identical events are deduplicated as redeliveries only if they have a `seq`. A message takes its
    first non-empty role and does not have to start with a `message` event.
    """
    kind, step = F.col("kind"), F.col("step")
    aggregated = (
        _deduplicate_and_order_events(events, turns_per_part)
        .groupBy(*_PART_KEYS, "turn", "message")
        .agg(
            F.sort_array(F.collect_list(F.struct(step, "text"))).alias("pieces"),
            F.coalesce(F.max(F.when(kind != "delta", step)), F.lit(0)).alias("restart"),
            null_to_empty(F.max_by(kind, F.when(kind != "delta", step))).alias("kind"),
            null_to_empty(F.min_by("role", F.when(F.col("role") != "", step))).alias(
                "role"
            ),
        )
    )
    restart = F.col("restart")
    active_chunks = F.filter(
        "pieces",
        lambda chunk: (chunk["step"] == restart)
        | (chunk["step"] > restart) & (kind != "edit"),
    )
    text = F.array_join(active_chunks["text"], "").alias("text")
    return aggregated.where(kind != "delete").select(
        *_PART_KEYS, "turn", "message", "role", text
    )


def _concat_segments(segments: Column) -> Column:
    """Concatenate (`text`, `loss_spans`) structs into one, adjusting the span offsets."""

    def shift_spans(segment: Column, end: Column) -> Column:
        return let(
            end - F.length(segment["text"]),
            lambda start: F.transform(
                segment["loss_spans"],
                lambda loss_span: span(
                    start + loss_span["start"], start + loss_span["end"]
                ),
            ),
        )

    def concatenate(segments: Column) -> Column:
        end_offsets = array_scan(
            F.transform(segments, lambda segment: F.length(segment["text"]))
        )
        return F.struct(
            F.array_join(segments["text"], "").alias("text"),
            F.flatten(F.zip_with(segments, end_offsets, shift_spans)).alias(
                "loss_spans"
            ),
        )

    return let(segments, concatenate)


def _render_message(message: Column, template: ChatTemplate) -> Column:
    header = F.concat(
        F.lit(template.start), template.escape(message["role"]), F.lit(template.body)
    )

    def render_turn(body: Column) -> Column:
        loss_spans = F.array(span(F.length(header), F.length(header) + F.length(body)))
        is_trained_role = message["role"] == template.trained_role
        return F.struct(
            F.concat(header, body, F.lit(template.end + "\n")).alias("text"),
            F.when(is_trained_role, loss_spans)
            .otherwise(F.array())
            .alias("loss_spans"),
        )

    return let(template.escape(message["text"]), render_turn)


def format_parts(
    events: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render the output of `reconstruct_messages` as `conv_id`, `part`, `text` and `loss_spans`.

    Each part covers `turns_per_part` turn numbers; concatenating the parts in order gives the full
    conversation. Messages with a null `turn` form a final part with a null `part`. A null `conv_id`
    is treated as a regular conversation. Loss spans cover only the trained role's text, as
    zero-based, end-exclusive code point offsets.
    """
    messages = F.sort_array(F.collect_list(F.struct("turn", "message", "role", "text")))
    turns = F.transform(messages, lambda message: _render_message(message, template))
    parts = reconstruct_messages(events, turns_per_part).groupBy(*_PART_KEYS)
    return parts.agg(_concat_segments(turns).alias("rendered")).select(
        *_PART_KEYS, "rendered.*"
    )


def format_conversations(
    events: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Merge the output of `format_parts` into one row per `conv_id`.

    A conversation's full `text` must fit in a single row. Only the few multipart conversations are
    shuffled a second time.
    """
    key = F.struct("conv_id")
    parts = events.select(key.alias("key"), _part_index(turns_per_part)).distinct()
    multipart_keys = materialize(parts.groupBy("key").count().where("count > 1"))
    single_part, multipart = (
        format_parts(
            filter_by_key(events, key, multipart_keys, is_multipart),
            template,
            turns_per_part,
        )
        for is_multipart in (False, True)
    )
    sortable_part = F.struct(
        F.col("part").isNull().alias("is_last"), "part", "text", "loss_spans"
    )
    merged = _concat_segments(F.sort_array(F.collect_list(sortable_part))).alias(
        "whole"
    )
    return single_part.drop("part").union(
        multipart.groupBy("conv_id").agg(merged).select("conv_id", "whole.*")
    )


def compute_conversation_digests(
    conversations: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute content digests for validating rendered conversations against their source.

    `turns_sha256` covers each parsed turn's role and text, each followed by a newline.
    `loss_chars` and `loss_sha256` cover the unescaped text within the loss spans.
    """
    loss_text = template.unescape(
        F.array_join(extract_spans(F.col("text"), F.col("loss_spans")), "")
    )
    parsed = conversations.select(
        "conv_id",
        "text",
        template.parse(F.col("text")).alias("turns"),
        loss_text.alias("trained"),
    )
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    return parsed.select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("trained").cast("bigint").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        F.length("text").cast("bigint").alias("formatted_chars"),
    )
