"""Secret scanning: detect and redact credentials in text.

Regex patterns match known formats. Any other long token is flagged if a `RandomnessModel` rates it
far more likely to be a random string than an identifier. Scans run in the JVM without a shuffle.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatgauge.llm.columns import let, null_to_empty, array_scan, extract_spans, span
from chatgauge.llm.randomness import RandomnessModel

PLACEHOLDER = "[REDACTED]"
# In nats: a token must be about 20,000 times more likely as a key than as an identifier.
MIN_LOG_RATIO = 10.0


class SecretPattern(NamedTuple):
    """A regex for one kind of secret. `group` captures the value and must end each match."""

    kind: str
    pattern: str
    group: int = 0
    min_chars: int = 0

    def is_long_enough(self, value: Column) -> Column:
        """Return whether a matched value has at least `min_chars` characters."""
        return F.length(value) >= self.min_chars


KNOWN_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i:(password|passwd|secret|token|api_?key))["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_chars=12,
    ),
    SecretPattern("access", r"AKIA[A-Z0-9]{14,}"),
    SecretPattern("hex", r"[0-9a-f]{16,}"),
)
RANDOM_TOKEN_PATTERN = SecretPattern("random", r"[A-Za-z0-9+/_-]{16,}")

_SECRETS_SCHEMA = (
    "ARRAY<STRUCT<start INT, rank INT, end INT, kind STRING, value_start INT>>"
)


def _find_pattern_matches(
    text: Column,
    secret_pattern: SecretPattern,
    rank: int,
    is_secret: Callable[[Column], Column],
) -> Column:
    """Return the leftmost non-overlapping matches of a pattern, filtered by `is_secret`.

    Spark does not expose match offsets, so they are computed as a cumulative sum of match and gap
    lengths. Texts without a secret are scanned only once.
    """
    pattern = F.lit(secret_pattern.pattern)

    def build_secret(length: Column, match: Column) -> Column:
        end = match["end"]
        fields = (
            match["start"],
            F.lit(rank),
            end,
            F.lit(secret_pattern.kind),
            end - length,
        )
        return F.when(length.isNotNull(), F.struct(*fields))

    def locate_secrets(lengths: Column) -> Column:
        gaps = F.slice(F.split(text, secret_pattern.pattern), 1, F.size(lengths))
        widths = F.transform(
            F.regexp_extract_all(text, pattern, 0), lambda match: F.length(match)
        )
        strides = F.zip_with(gaps, widths, lambda gap, width: F.length(gap) + width)
        matches = F.zip_with(
            widths, array_scan(strides), lambda width, end: span(end - width, end)
        )
        secrets = F.array_compact(F.zip_with(lengths, matches, build_secret)).cast(
            _SECRETS_SCHEMA
        )
        has_secret = F.exists(lengths, lambda length: length.isNotNull())
        return F.when(has_secret, secrets).otherwise(F.array())

    values = F.regexp_extract_all(text, pattern, secret_pattern.group)
    secret_lengths = F.transform(
        values, lambda value: F.when(is_secret(value), F.length(value))
    )
    return let(secret_lengths, locate_secrets)


def find_secrets(
    text: Column | str, model: RandomnessModel, min_log_ratio: float = MIN_LOG_RATIO
) -> Column:
    """Return the secrets in a text, sorted by start offset and then by pattern order.

    Each has a `kind` and the `start` and `end` of the full match as zero-based code point offsets.
    The value to redact begins at `value_start`, which in an assignment comes after the name.
    Secrets of different kinds may overlap. Null text yields an empty array.
    """
    text = null_to_empty(text)
    known_matches = (
        _find_pattern_matches(text, secret_pattern, rank, secret_pattern.is_long_enough)
        for rank, secret_pattern in enumerate(KNOWN_PATTERNS)
    )
    random_matches = _find_pattern_matches(
        text,
        RANDOM_TOKEN_PATTERN,
        len(KNOWN_PATTERNS),
        lambda value: model.log_ratio(value) >= min_log_ratio,
    )
    sorted_secrets = F.sort_array(F.concat(*known_matches, random_matches))
    return F.transform(sorted_secrets, lambda secret: secret.dropFields("rank"))


def redact(text: Column, secrets: Column, placeholder: str = PLACEHOLDER) -> Column:
    """Replace secret values with `placeholder`, merging overlapping or adjacent spans."""

    def redact_spans(spans: Column) -> Column:
        gap_starts = F.array_prepend(array_scan(spans["end"], F.greatest), F.lit(0))
        gaps = F.zip_with(
            gap_starts, F.array_append(spans["start"], F.length(text)), span
        )
        retained_spans = F.filter(
            gaps, lambda gap, i: (gap["start"] < gap["end"]) | i.isin(0, F.size(spans))
        )
        redacted_text = F.array_join(extract_spans(text, retained_spans), placeholder)
        return F.when(F.size(spans) > 0, redacted_text).otherwise(text)

    value_spans = F.transform(
        secrets, lambda secret: span(secret["value_start"], secret["end"])
    )
    return let(F.sort_array(value_spans), redact_spans)


def scan_secrets(
    docs: DataFrame, model: RandomnessModel, min_log_ratio: float = MIN_LOG_RATIO
) -> DataFrame:
    """Add a `secrets` column by applying `find_secrets` to `text`. Duplicate rows are preserved."""
    return docs.withColumn("secrets", find_secrets("text", model, min_log_ratio))


def redact_secrets(
    docs: DataFrame, model: RandomnessModel, min_log_ratio: float = MIN_LOG_RATIO
) -> DataFrame:
    """Redact secrets in each row's `text`. Nulls and texts without secrets are unchanged."""
    secrets = find_secrets("text", model, min_log_ratio)
    return docs.withColumn("text", redact(F.col("text"), secrets))
