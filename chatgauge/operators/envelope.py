"""Encode and decode the JSON wire format for messages on the topic."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatgauge.functions.jsontext import (
    as_integer,
    as_lenient_integer,
    as_string,
    is_canonical_json,
    lower_hex_escapes,
    with_pushdown_barrier,
    parse_canonical_json,
    to_json_text,
    with_untyped_object,
)
from chatgauge.functions.time import iso_time

# Maps each JSON key of a record to its column, in serialization order.
WIRE_KEYS = {
    "Time": "iso_time",
    "Channel": "channel",
    "User": "user_name",
    "Message": "message",
    "Viewers": "viewers",
    "Game": "game",
    "Delay": "delay",
}
# Required keys, in validation order.
REQUIRED_KEYS = ("Channel", "Viewers", "Game", "Message")
# Fallback row for a record in which a required key is missing or has the wrong type.
ERROR_CHANNEL = "Error"
FALLBACK_VALUES = {
    "channel": ERROR_CHANNEL,
    "user_name": None,
    "message": "",
    "viewers": 0,
    "game": "Error",
    "delay": None,
}
# A record is late if it arrives more than this long after it was sent.
ALLOWED_DELAY_S = 10

_INTEGER_READERS = {"Viewers": as_lenient_integer, "Delay": as_integer}
_WIRE_TYPES = {key: "INT" if key in _INTEGER_READERS else "STRING" for key in WIRE_KEYS}
_WIRE_TIME_PATTERN = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}Z\z"


def exclude_error_channel(df: DataFrame) -> DataFrame:
    """Filter out the placeholder channel assigned to invalid records."""
    return df.where(F.col("channel") != ERROR_CHANNEL)


def from_known_users(messages: DataFrame) -> DataFrame:
    """Keep messages with a non-null `user_name`, excluding the error channel."""
    return exclude_error_channel(messages).where(F.col("user_name").isNotNull())


def encode(messages: DataFrame) -> DataFrame:
    """Serialize enriched messages to topic records, keeping `seq` and using `ts` as `arrival_ts`."""
    record = F.struct(*(F.col(column).alias(key) for key, column in WIRE_KEYS.items()))
    return (
        messages.withColumn("iso_time", iso_time("ts"))
        .select(
            "seq",
            F.col("ts").alias("arrival_ts"),
            to_json_text(record).alias("payload"),
        )
        .withColumn("payload", lower_hex_escapes("payload"))
    )


def _with_parsed_payload(records: DataFrame) -> DataFrame:
    """Parse the payload into the `claims` struct, which is null for a malformed record.

    Nearly all records use the canonical layout from `encode`. Only the rest are parsed field by field.
    """
    fields = F.col("fields")
    typed_fields = (
        _INTEGER_READERS.get(key, as_string)(fields[key]).alias(key)
        for key in WIRE_KEYS
    )
    parsed_df = records.withColumn(
        "claims", parse_canonical_json("payload", _WIRE_TYPES)
    ).withColumn("irregular", F.when(F.col("claims").isNull(), F.col("payload")))
    return with_untyped_object(
        parsed_df, "fields", "irregular", list(WIRE_KEYS)
    ).withColumn(
        "claims",
        F.when(fields.isNull(), F.col("claims")).otherwise(F.struct(*typed_fields)),
    )


def parse_records(records: DataFrame) -> DataFrame:
    """Parse each payload into the `WIRE_KEYS` columns, with null for missing or mistyped fields.

    A record `is_readable` if it is a single, strictly valid JSON object. `sent_ts` is its event
    time, if valid.
    """
    parsed_payload = F.col("claims")
    time_text = F.col("iso_time")
    payload_columns = (
        parsed_payload[key].alias(column) for key, column in WIRE_KEYS.items()
    )
    return (
        _with_parsed_payload(records)
        .select(
            *records.columns,
            with_pushdown_barrier(
                parsed_payload.isNotNull().alias("is_readable"), *payload_columns
            ),
        )
        .withColumn(
            "sent_ts",
            F.when(
                time_text.rlike(_WIRE_TIME_PATTERN), time_text.try_cast("timestamp")
            ),
        )
    )


def first_invalid_key() -> Column:
    """Return a parsed record's first missing or mistyped required key, or null if all are valid."""
    return F.coalesce(
        *(F.when(F.col(WIRE_KEYS[key]).isNull(), key) for key in REQUIRED_KEYS)
    )


def decode(records: DataFrame) -> DataFrame:
    """Deserialize topic records into typed messages without failing on bad input.

    The `outcome` is 'ok', 'fallback' for an invalid record replaced with `FALLBACK_VALUES`, or
    'rejected' for a malformed one, which keeps its `payload` and has null message columns. A record
    without a valid event time falls back to its arrival time.
    """
    is_readable = F.col("is_readable")
    is_complete = first_invalid_key().isNull()
    outcome = (
        F.when(is_complete, "ok").when(is_readable, "fallback").otherwise("rejected")
    )
    return parse_records(records).select(
        "seq",
        outcome.alias("outcome"),
        F.when(is_readable, F.coalesce("sent_ts", "arrival_ts")).alias("ts"),
        *(
            F.when(is_complete, F.col(name))
            .when(is_readable, F.lit(fallback))
            .alias(name)
            for name, fallback in FALLBACK_VALUES.items()
        ),
        "arrival_ts",
        F.when(~is_readable, F.col("payload")).alias("payload"),
    )


def get_accepted_messages(decoded_df: DataFrame) -> DataFrame:
    """Return the decoded messages that were not rejected, including fallback rows."""
    return decoded_df.where(F.col("outcome") != "rejected").drop("outcome", "payload")


def rejected(decoded_df: DataFrame) -> DataFrame:
    """Return the rejected records with their raw payloads."""
    return decoded_df.where(F.col("outcome") == "rejected").select(
        "seq", "arrival_ts", "payload"
    )


def get_malformed_records(records: DataFrame) -> DataFrame:
    """Return the records that `decode` rejects, without parsing canonical payloads."""
    return rejected(decode(records.where(~is_canonical_json("payload", _WIRE_TYPES))))
