"""Reports on the moderator-maintained list of bot accounts.

The list is a manually entered service setting. An entry applies only if it matches an account name
exactly, and it then applies retroactively to all of that account's messages.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatgauge.folders import materialize
from chatgauge.operators.envelope import from_known_users


def summarize_bot_list(bot_list: DataFrame) -> DataFrame:
    """Return the number of `entries` and the `first_listed` time for each listed `user_name`."""
    valid_entries = bot_list.where(F.col("user_name").isNotNull())
    return valid_entries.groupBy("user_name").agg(
        F.count("*").alias("entries"), F.min("listed_ts").alias("first_listed")
    )


def to_bot_predictions(bot_list: DataFrame) -> DataFrame:
    """Convert the bot list to the model prediction schema: `user_name` and `is_automated`."""
    return summarize_bot_list(bot_list).select(
        "user_name", F.lit(True).alias("is_automated")
    )


def audit_bot_list(bot_list: DataFrame, messages: DataFrame) -> DataFrame:
    """Add `message_count`, `finding` and `meant` to the output of `summarize_bot_list`.

    A listed name is 'active' if it has messages. Otherwise it is 'mistyped' if it matches a chatter
    ignoring case and surrounding spaces, and `meant` holds the match with the most messages. All
    other names are 'unseen'.
    """
    message_count = F.col("message_count")
    normalized_name = F.lower(F.trim("user_name"))
    user_counts = materialize(
        from_known_users(messages)
        .groupBy("user_name")
        .agg(F.count("*").alias("message_count"))
    )
    best_matches = user_counts.groupBy(normalized_name.alias("plain_name")).agg(
        F.max(F.struct(message_count, "user_name"))["user_name"].alias("lookalike")
    )
    listed_users = summarize_bot_list(bot_list)
    suggestion = F.when(message_count.isNull(), F.col("lookalike"))
    finding = (
        F.when(message_count > 0, "active")
        .when(suggestion.isNotNull(), "mistyped")
        .otherwise("unseen")
    )
    return (
        listed_users.join(user_counts, "user_name", "left")
        .join(best_matches, normalized_name == F.col("plain_name"), "left")
        .select(
            *listed_users.columns,
            F.coalesce(message_count, F.lit(0)).alias("message_count"),
            finding.alias("finding"),
            suggestion.alias("meant"),
        )
    )
