"""Benchmark decontamination: find documents that contain passages from evaluation items.

This is a set containment join on word shingles between item windows and documents. A matching
document must contain every shingle of a window, so prefix filtering only needs to join on the
window's rarest shingle. That shingle's position determines the candidate window position; if it is
within the document's bounds, the words are compared exactly. Hashes only generate candidates.

Documents are scanned once, without a shuffle. Each candidate shingle is materialized with a few
words of context, which is all that frequency counting and verification need.
"""

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatgauge.folders import materialize
from chatgauge.llm.columns import document_key, null_to_empty
from chatgauge.llm.frames import annotate, filter_by_key, materialize_lookup, sieve
from chatgauge.operators.keyed import as_lookup

# Words consist of ASCII letters, ASCII digits and any non-ASCII characters.
_WORD = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"
_SEPARATORS = "".join(chr(code) for code in range(128) if not chr(code).isalnum())


@dataclass(frozen=True)
class OverlapConfig:
    """A match requires `window_words` consecutive words. `shingle_words` only affects performance."""

    window_words: int = 10
    shingle_words: int = 5

    def __post_init__(self) -> None:
        if min(self.window_words, self.shingle_words) < 1:
            raise ValueError("windows and shingles need at least one word")


def _split_words(text: str) -> Column:
    normalized = F.translate(
        null_to_empty(text),
        string.ascii_uppercase + _SEPARATORS,
        string.ascii_lowercase + " " * len(_SEPARATORS),
    )
    return F.array_remove(F.split(normalized, " "), "")


def _extract_passage(start: Column, length: Column) -> Column:
    return F.array_join(F.slice("words", start + 1, length), " ")


def _windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return each distinct window's `passage` and `length`, with the `item_ids` that contain it."""
    items = benchmark.select(
        F.col("item_id").cast("string"), _split_words("text").alias("words")
    )
    length = F.least(F.size("words"), F.lit(window_words))
    starts = F.explode(F.sequence(F.lit(0), F.size("words") - length))
    return (
        items.select("*", length.alias("length"), starts.alias("start"))
        .where("length > 0")
        .groupBy(
            _extract_passage(F.col("start"), F.col("length")).alias("passage"), "length"
        )
        .agg(F.collect_set("item_id").alias("item_ids"))
    )


def _explode_shingles(df: DataFrame, widths: list[int]) -> DataFrame:
    """Explode `words` into one row per `position` and `width`, with the `shingle` hash."""

    def build_shingle(width: int) -> Column:
        words = (F.get("words", F.col("position") + offset) for offset in range(width))
        shingle_hash = F.xxhash64(F.lit(width), *words)
        return F.struct(F.lit(width).alias("width"), shingle_hash.alias("shingle"))

    # A non-outer explode would make Spark split each text two more times to filter out empty arrays.
    positions = df.select("*", F.posexplode_outer("words").alias("position", "word"))
    return positions.select(
        *df.columns,
        F.size("words").alias("n_words"),
        "position",
        F.inline(F.array(*map(build_shingle, widths))),
    )


def _select_rarest_shingles(
    window_shingles: DataFrame, occurrences: DataFrame
) -> DataFrame:
    """Select each window's rarest `shingle`, with its `offset` and the window's `length`.

    Windows with a shingle that occurs in no document are dropped. The result is deduplicated, so a
    shingle generates a bounded number of candidates regardless of how many items share it.
    """
    frequency = occurrences.groupBy("shingle").agg(F.count("*").alias("times"))
    sort_key = F.struct(
        F.coalesce("times", F.lit(0)).alias("times"),
        "shingle",
        F.col("position").alias("offset"),
        F.col("n_words").alias("length"),
    )
    return (
        window_shingles.join(as_lookup(frequency), "shingle", "left")
        .groupBy("passage")
        .agg(F.min(sort_key).alias("rarest"))
        .where("rarest.times > 0")
        .select("rarest.shingle", "rarest.offset", "rarest.length")
        .distinct()
    )


def _find_shingle_occurrences(
    docs: DataFrame,
    window_shingles: DataFrame,
    widths: list[int],
    config: OverlapConfig,
) -> DataFrame:
    """Find candidate positions of each window `shingle` for each document `key`.

    `words` holds the context a window with this shingle could cover, starting at position `first`.
    """
    tokenized = docs.select(
        document_key().alias("key"), _split_words("text").alias("words")
    )
    position = F.col("position")
    width = F.col("width")
    # A shingle shorter than `shingle_words` is a whole window, so it needs no context.
    context_size = F.when(
        width == config.shingle_words, config.window_words - width
    ).otherwise(0)
    context_start = F.greatest(position - context_size, F.lit(0))
    return sieve(
        _explode_shingles(tokenized, widths), window_shingles, "shingle"
    ).select(
        "key",
        "n_words",
        "position",
        "shingle",
        context_start.alias("first"),
        F.slice(
            "words", context_start + 1, position + width + context_size - context_start
        ).alias("words"),
    )


def _find_candidate_passages(
    docs: DataFrame, windows: DataFrame, config: OverlapConfig
) -> DataFrame:
    """Return the document `key`, `start` and `passage` of each candidate window match."""
    width = F.least("length", F.lit(config.shingle_words))
    widths = sorted(row[0] for row in windows.select(width).distinct().collect()) or [1]
    window_words = windows.select(
        "passage", "length", F.split("passage", " ").alias("words")
    )
    window_shingles = _explode_shingles(window_words, widths).where(
        (F.col("width") == width) & (F.col("position") + width <= F.col("length"))
    )
    occurrences = materialize(
        _find_shingle_occurrences(docs, window_shingles, widths, config)
    )
    start = F.col("position") - F.col("offset")
    # Clamp the offset because Spark may extract the passage before applying the bounds filter.
    passage = _extract_passage(
        F.greatest(start - F.col("first"), F.lit(0)), F.col("length")
    )
    return (
        occurrences.join(
            materialize_lookup(_select_rarest_shingles(window_shingles, occurrences)),
            "shingle",
        )
        .where(start.between(0, F.col("n_words") - F.col("length")))
        .select("key", start.alias("start"), passage.alias("passage"))
    )


def _find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig
) -> DataFrame:
    """Return `hit_words` and `item_ids` for each document `key` that matches a benchmark window."""
    windows = materialize(_windows(benchmark, config.window_words))
    verified = _find_candidate_passages(docs, windows, config).join(
        materialize_lookup(windows), "passage"
    )

    def collect_sorted_union(arrays: Column) -> Column:
        return F.sort_array(F.array_distinct(F.flatten(F.collect_set(arrays))))

    matched_positions = F.sequence("start", F.col("start") + F.col("length") - 1)
    return verified.groupBy("key").agg(
        collect_sorted_union(matched_positions).alias("hit_words"),
        collect_sorted_union(F.col("item_ids")).alias("item_ids"),
    )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Annotate each row of `docs` with its `text` overlap with `benchmark` (`item_id`, `text`).

    Text is split on non-alphanumeric ASCII characters, and ASCII letters are lowercased. A window
    is `window_words` consecutive words of an item, or the whole item if it is shorter. The added
    columns are `n_words`; `hit_words`, the zero-based positions of words in any matched window;
    and `item_ids`, the IDs of the matched items as sorted strings.

    Null texts have no words and never match. Duplicate documents are each annotated, and duplicate
    items count once. An item with a null ID contributes to `hit_words` but not to `item_ids`.
    """
    return annotate(
        docs.withColumn(
            "n_words",
            F.regexp_count(null_to_empty("text"), F.lit(_WORD)).cast("bigint"),
        ),
        document_key(),
        _find_benchmark_matches(docs, benchmark, config),
        lambda result: {
            name: F.coalesce(result[name], F.array())
            for name in ("hit_words", "item_ids")
        },
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Drop rows for which `find_contamination` finds a match, leaving the rest unchanged."""
    contaminated = _find_benchmark_matches(docs, benchmark, config)
    return filter_by_key(docs, document_key(), contaminated, keep_listed=False)
