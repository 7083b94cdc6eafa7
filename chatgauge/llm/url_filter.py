"""Filter URLs with allow and block rules on hosts and paths.

Each URL is expanded into the host suffixes and path prefixes that a rule could match. A semi-join
on a 32-bit digest prefix discards nearly all candidates, and the prefix table can be broadcast for
much larger rule lists than the full rules could. The rest are verified against the full digest.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatgauge.folders import materialize
from chatgauge.llm.columns import ascii_lower, null_to_empty
from chatgauge.llm.frames import annotate, materialize_lookup

ALLOW, BLOCK = "allow", "block"
RULES = "host STRING, path STRING, verdict STRING"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_PREFIX_DIGITS = 8


def with_host_and_path(pages: DataFrame) -> DataFrame:
    """Parse `url` into `host` (with A-Z lowercased) and `path` columns.

    The host runs from the first `://` to the next `/`, `?` or `#`, and the path from there to the
    next `?` or `#`. Both are empty if the URL is null or has no `://`.
    """
    host, path = (
        F.regexp_extract(null_to_empty("url"), _HOST_AND_PATH, group)
        for group in (1, 2)
    )
    return pages.withColumns({"host": ascii_lower(host), "path": path})


def _url_digest(host: Column, path: Column) -> Column:
    return F.sha2(F.concat(host, F.lit("?"), path), 256)


def _digest_prefix() -> Column:
    return F.conv(F.left("digest", F.lit(_PREFIX_DIGITS)), 16, 10).cast("bigint")


def _build_rule_index(rules: DataFrame) -> DataFrame:
    """Deduplicate rules to one row per `digest`, with a `listing` struct ordered by precedence."""
    host = ascii_lower("host")
    path = null_to_empty("path")
    ranked_rule = F.struct(
        F.length(F.concat(host, path)).alias("length"),
        F.length(host).alias("host_length"),
        (F.col("verdict") == BLOCK).alias("blocks"),
        "verdict",
        F.concat(host, path).alias("rule"),
    )
    return (
        rules.where(host.isNotNull() & F.col("verdict").isin(ALLOW, BLOCK))
        .groupBy(
            _url_digest(host, path).alias("digest"),
            F.size(F.split(host, r"\.")).alias("labels"),
            F.length(path).alias("path_length"),
        )
        .agg(F.max(ranked_rule).alias("listing"))
    )


def _get_rule_lengths(rule_index: DataFrame) -> tuple[Column, Column]:
    """Return the rules' distinct host label counts and path lengths as array literals."""
    # Safe to collect: the number of distinct sizes is bounded by the length of the longest rule.
    sizes = rule_index.select(
        F.collect_set("labels"), F.collect_set("path_length")
    ).first()
    label_counts, path_lengths = (F.lit(sorted(values) or [0]) for values in sizes)
    return label_counts, path_lengths


def _host_suffix(host: Column, label_count: Column) -> Column:
    return F.call_function("substring_index", host, F.lit("."), -label_count)


def _url_match_key(label_counts: Column, path_lengths: Column) -> Column:
    """Truncate `host` and `path` to the longest rule sizes. URLs with equal keys share a verdict."""
    return F.struct(
        _host_suffix(F.col("host"), F.array_max(label_counts)).alias("host"),
        F.left("path", F.array_max(path_lengths)).alias("path"),
    )


def _generate_candidate_digests(
    url_keys: DataFrame, label_counts: Column, path_lengths: Column
) -> DataFrame:
    """Compute a `digest` per host suffix and path prefix of each `key`, at the sizes rules use."""
    host, path = F.col("key.host"), F.col("key.path")
    suffixes = F.transform(label_counts, lambda count: _host_suffix(host, count))
    valid_lengths = F.filter(path_lengths, lambda length: length <= F.length(path))
    return (
        url_keys.withColumn("suffix", F.explode(F.array_distinct(suffixes)))
        .withColumn("path_length", F.explode(valid_lengths))
        .select(
            "key",
            _url_digest(F.col("suffix"), F.left(path, "path_length")).alias("digest"),
        )
    )


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Add the `host` and `path` of each row's `url`, the best matching `rule` and its `verdict`.

    A rule (`host`, `path`, `verdict`) matches its host and all subdomains when its path is a prefix
    of the URL's. The longest rule wins; ties go to the longer host, and then to `block`. Unmatched
    URLs, such as null ones, get a null rule and the `default` verdict.

    A null rule path matches every path. Rules with a null host, or a verdict other than `allow` or
    `block`, are ignored. Rules are deduplicated; duplicate pages are kept and each get a verdict.
    """
    rule_index = materialize(_build_rule_index(rules))
    sizes = _get_rule_lengths(rule_index)
    parsed_pages = with_host_and_path(pages)
    key = _url_match_key(*sizes)
    prefixes = rule_index.select(_digest_prefix().alias("prefix")).distinct()
    best_matches = (
        _generate_candidate_digests(
            parsed_pages.select(key.alias("key")).distinct(), *sizes
        )
        .join(
            materialize_lookup(prefixes),
            _digest_prefix() == F.col("prefix"),
            "left_semi",
        )
        .join(materialize_lookup(rule_index.select("digest", "listing")), "digest")
        .groupBy("key")
        .agg(F.max("listing").alias("listing"))
        .select("key", "listing.rule", "listing.verdict")
    )

    def build_result_columns(match: Column) -> dict[str, Column]:
        return {
            "rule": match["rule"],
            "verdict": F.coalesce(match["verdict"], F.lit(default)),
        }

    return annotate(parsed_pages, key, best_matches, build_result_columns)
