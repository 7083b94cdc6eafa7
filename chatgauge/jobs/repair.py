"""Reassign messages counted under the error channel to their original channels."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatgauge.folders import materialize
from chatgauge.functions.time import MINUTE_S
from chatgauge.operators.envelope import (
    ERROR_CHANNEL,
    FALLBACK_VALUES,
    first_invalid_key,
    parse_records,
)
from chatgauge.operators.history import HISTORY_KEY
from chatgauge.operators.ordered import forward_fill
from chatgauge.operators.status import window_counts, window_status, with_history_key
from chatgauge.stores.service import ServiceTables

_FIELDS = ("channel", "message", "viewers", "game")


def repair_messages(records: DataFrame) -> DataFrame:
    """Return parseable records as messages, with `is_repaired` ones restored to their channel.

    A record is repairable if it has a channel and a message. A missing game becomes an empty
    string. A missing viewer count is forward-filled from the channel's last valid record, if any.
    """
    ts = F.coalesce("sent_ts", "arrival_ts")
    is_valid = F.col("is_sound")
    parsed = materialize(
        parse_records(records)
        .where("is_readable")
        .select(
            "seq",
            ts.alias("ts"),
            *_FIELDS,
            first_invalid_key().isNull().alias("is_sound"),
        )
    )
    has_required_fields = F.col("channel").isNotNull() & F.col("message").isNotNull()
    # Valid records only supply viewer counts here, so keep their text out of the shuffle.
    fill_input = parsed.where(has_required_fields).withColumn(
        "message", F.when(~is_valid, F.col("message"))
    )
    fill_exprs = {"lent": F.when(is_valid, F.col("viewers"))}
    imputed = (
        forward_fill(fill_input, ["channel"], ["ts", "seq"], fill_exprs, MINUTE_S)
        .where(~is_valid)
        .withColumn("viewers", F.coalesce("viewers", "lent"))
        .fillna("", ["game"])
        .select(*parsed.columns)
    )
    is_complete = first_invalid_key().isNull()
    return imputed.union(parsed.where(is_valid | ~has_required_fields)).select(
        "seq",
        "ts",
        *(
            F.when(is_complete, F.col(c)).otherwise(F.lit(FALLBACK_VALUES[c])).alias(c)
            for c in _FIELDS
        ),
        (is_complete & ~is_valid).alias("is_repaired"),
    )


def repair_history(records: DataFrame, tables: ServiceTables) -> DataFrame:
    """Repair the history built from `records`, and return it with a `repaired` count per window.

    Only windows that gain or lose a record are replaced, and error windows left empty are deleted.
    """
    messages = materialize(repair_messages(records))
    repaired = messages.where("is_repaired")
    added_counts = with_history_key(window_counts(repaired, tables.windows))
    removed_counts = window_counts(
        repaired.withColumn("channel", F.lit(ERROR_CHANNEL)), tables.windows
    )
    affected_keys = (
        added_counts.union(with_history_key(removed_counts))
        .select(*HISTORY_KEY)
        .distinct()
    )
    tables.history.replace_windows(
        affected_keys, window_status(messages, tables.windows)
    )

    history = tables.history.read()
    repair_counts = added_counts.select(
        *HISTORY_KEY, F.col("message_count").alias("repaired")
    )
    return history.join(repair_counts, list(HISTORY_KEY), "left").select(
        *history.columns, F.coalesce("repaired", F.lit(0)).alias("repaired")
    )
