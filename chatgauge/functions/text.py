"""Channel name parsing, tokenization and token counts."""

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Only ASCII whitespace (codes 9 to 13, and 32) separates words, matching \s in Java regexes.
_WORD = r"\S+"
_IRREGULAR_WHITESPACE = ("  ", "\t", "\n", "\v", "\f", "\r")


def channel_name(target: Column | str) -> Column:
    """Strip the first character, normally `#`, from a chat target."""
    return F.substr(target, F.lit(2))


def words(message: Column | str) -> Column:
    """Split a message into whitespace-delimited words, without normalization."""
    return F.regexp_extract_all(message, F.lit(_WORD), 0)


def token_count(message: Column | str) -> Column:
    """Count the tokens in a message for the spam metric.

    Each word is a token, and so is whitespace before the first word. An empty string has one token
    and a whitespace-only string has none. Nearly all messages are single-spaced, so a fast path
    counts spaces, which takes half the time of a regex.
    """
    space = F.lit(" ")
    needs_regex = reduce(
        operator.or_,
        (
            F.contains(message, F.lit(whitespace))
            for whitespace in _IRREGULAR_WHITESPACE
        ),
        F.endswith(message, space),
    )
    leading_tokens = F.rlike(message, F.lit(r"^\s+\S")).cast("int")
    space_count = F.octet_length(message) - F.octet_length(F.replace(message, space))
    return F.when(
        needs_regex, F.regexp_count(message, F.lit(_WORD)) + leading_tokens
    ).otherwise(space_count + 1)
