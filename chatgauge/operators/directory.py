"""Parse live-channel directory pages, validate polls and deduplicate entries by channel."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatgauge.folders import materialize
from chatgauge.functions.jsontext import with_pushdown_barrier, with_typed_object
from chatgauge.operators.keyed import as_lookup, latest
from chatgauge.operators.timeline import build_timeline

POLL_INTERVAL_S = 20
FOLLOWED_CHANNELS = 500
ATTRIBUTES = ("viewers", "game", "delay")
# Sort order of the entries within a poll.
ENTRY_ORDER = ("list_position", "page_id")

_ENTRIES = (
    "ARRAY<STRUCT<channel STRUCT<name STRING>, viewers INT, game STRING, delay INT>>"
)
PARSED_PAGES = f"page_id BIGINT, poll_ts TIMESTAMP, page_offset BIGINT, entries {_ENTRIES}, is_good BOOLEAN"
POLLS = (
    "poll_ts TIMESTAMP, pages BIGINT, bad_pages BIGINT, is_valid BOOLEAN, poll_number BIGINT, "
    "next_ts TIMESTAMP"
)


class Directory(NamedTuple):
    """The outputs of `validate_polls`, `get_valid_entries` and `sightings`."""

    polls: DataFrame
    entries: DataFrame
    sightings: DataFrame


def parse_pages(pages: DataFrame) -> DataFrame:
    """Parse each page's `entries`. `is_good` means the list exists and every channel has a name."""
    entries = F.col("page.streams")
    all_named = F.forall(entries, lambda entry: entry["channel"]["name"] != "")
    return with_typed_object(pages, "page", "body", f"streams {_ENTRIES}").select(
        "page_id",
        "poll_ts",
        "page_offset",
        with_pushdown_barrier(
            entries.alias("entries"),
            F.coalesce(all_named, F.lit(False)).alias("is_good"),
        ),
    )


def list_entries(parsed_pages: DataFrame) -> DataFrame:
    """Explode pages into one row per entry, with its `list_position` in the poll and page columns."""
    page_columns = parsed_pages.drop("page_offset", "entries", "is_good").columns
    return parsed_pages.select(
        "*", F.posexplode("entries").alias("index", "entry")
    ).select(
        *page_columns,
        (F.col("page_offset") + F.col("index")).alias("list_position"),
        F.col("entry.channel.name").alias("channel"),
        *(f"entry.{name}" for name in ATTRIBUTES),
    )


def validate_polls(parsed_pages: DataFrame, poll_number_offset: int = 0) -> DataFrame:
    """Return one row per poll, with `is_valid` set only if all of its pages are valid.

    `poll_number` is a running count of valid polls, so an invalid poll repeats the number of the
    last valid one, which stays in effect. `next_ts` is the timestamp of the next poll, valid or not.
    """
    polls = (
        parsed_pages.groupBy("poll_ts")
        .agg(
            F.count("*").alias("pages"),
            F.count_if(~F.col("is_good")).alias("bad_pages"),
        )
        .withColumn("is_valid", F.col("bad_pages") == 0)
    )
    numbered_polls = build_timeline(polls, "poll_ts", "poll_number", F.col("is_valid"))
    return numbered_polls.withColumn(
        "poll_number", F.col("poll_number") + poll_number_offset
    )


def validate_polls_from_pages(pages: DataFrame) -> DataFrame:
    """Run `validate_polls` on raw pages, parsing them once and discarding their entries."""
    return validate_polls(materialize(parse_pages(pages).select("poll_ts", "is_good")))


def get_valid_entries(parsed_pages: DataFrame, polls: DataFrame) -> DataFrame:
    """Return all entries from valid polls, with their `poll_number`."""
    valid_polls = polls.where("is_valid").select("poll_ts", "poll_number")
    return list_entries(parsed_pages.join(valid_polls, "poll_ts"))


def sightings(entries: DataFrame) -> DataFrame:
    """Deduplicate `get_valid_entries` output for the roster, keeping the last per channel and poll."""
    last_entries = latest(entries, ["channel", "poll_number"], ENTRY_ORDER)
    return last_entries.select("channel", "poll_number", "poll_ts", *ATTRIBUTES)


def filter_followed_entries(entries: DataFrame, follow_limit: int | None) -> DataFrame:
    """Keep the entries in the first `follow_limit` positions of each poll, or all if it is None."""
    return (
        entries
        if follow_limit is None
        else entries.where(F.col("list_position") < follow_limit)
    )


def read_directory(pages: DataFrame, follow_limit: int | None = None) -> Directory:
    """Parse raw pages once and derive the inputs for the roster transformations."""
    parsed_pages = materialize(parse_pages(pages))
    polls = materialize(validate_polls(parsed_pages))
    entries = filter_followed_entries(
        get_valid_entries(parsed_pages, polls), follow_limit
    )
    return Directory(polls, entries, sightings(entries))


def get_top_entries(pages: DataFrame, size: int = FOLLOWED_CHANNELS) -> DataFrame:
    """Return the first `size` positions of each valid poll, using the latest page on overlaps."""
    is_invalid = ~F.col("is_good")
    parsed_pages = materialize(
        parse_pages(pages).where(is_invalid | (F.col("page_offset") < size))
    )
    invalid_polls = as_lookup(
        parsed_pages.where(is_invalid).select("poll_ts").distinct()
    )
    valid_pages = parsed_pages.join(invalid_polls, "poll_ts", "left_anti")
    entries = list_entries(valid_pages).where(F.col("list_position") < size)
    return latest(entries, ["poll_ts", "list_position"], ["page_id"]).drop("page_id")


def keep_first_listings(entries: DataFrame) -> DataFrame:
    """Keep the first entry per channel and poll, with the number of positions the channel occupies."""
    first_entry = F.min(F.struct("list_position", *ATTRIBUTES))
    return (
        entries.distinct()
        .groupBy("poll_ts", "channel")
        .agg(first_entry.alias("entry"), F.count("*").alias("listings"))
        .select("poll_ts", "channel", "entry.*", "listings")
    )


def keep_last_listings(entries: DataFrame) -> DataFrame:
    """Keep the last entry per channel and poll, which takes precedence over earlier ones."""
    return latest(entries, ["poll_ts", "channel"], ["list_position"])
