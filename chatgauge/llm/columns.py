"""Column expressions shared across operators. All of them run in the JVM."""

import operator
import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_UTF32_BOM = b"\x00\x00\xfe\xff"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def document_key() -> Column:
    """Build a compact join key from `doc_id` and `text`. It is never null, even if they are."""
    return F.struct("doc_id", F.xxhash64(null_to_empty("text")).alias("text_hash"))


def is_held_out(folds: int, fold: int = 1) -> Column:
    """Check whether the CRC-32 of `doc_id` as a string maps to `fold`. False for null IDs."""
    checksum = F.crc32(F.col("doc_id").cast("string").cast("binary"))
    return (checksum % folds).eqNullSafe(fold)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply `body` to `value`, which is computed once even if `body` uses it in a loop."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def array_scan(
    numbers: Column, combine: Callable[[Column, Column], Column] = operator.add
) -> Column:
    """Compute an inclusive prefix scan: running totals, or maxima if `combine` is `greatest`.

    Appending to an array copies it, so a plain fold would be quadratic. Instead, each step doubles
    the range that each element aggregates.
    """

    def scan_step(totals: Column, step: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), step)
        return F.transform(
            totals,
            lambda total, index: F.when(index < stride, total).otherwise(
                combine(F.get(totals, index - stride), total)
            ),
        )

    def scan(values: Column) -> Column:
        last_step = F.log2(F.size(values) + 1).cast("int")
        return F.aggregate(F.sequence(F.lit(0), last_step), values, scan_step)

    return let(numbers, scan)


def span(start: Column, end: Column) -> Column:
    """Build a text span from zero-based, end-exclusive code point offsets."""
    return F.struct(start.alias("start"), end.alias("end"))


def extract_spans(text: Column, spans: Column) -> Column:
    """Extract the substring for each span.

    `substring` scans a string from the start, so spans are sliced from a fixed-width encoding.
    Each slice gets its own byte order mark so the decoder does not strip one belonging to the text.
    """

    def extract_span(encoded: Column, bounds: Column) -> Column:
        span_bytes = F.substring(
            encoded, 4 * bounds["start"] + 1, 4 * (bounds["end"] - bounds["start"])
        )
        return F.decode(F.concat(F.lit(_UTF32_BOM), span_bytes), "UTF-32")

    return let(
        F.encode(text, "UTF-32"),
        lambda encoded: F.transform(
            spans, lambda bounds: extract_span(encoded, bounds)
        ),
    )
