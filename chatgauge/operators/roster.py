"""The roster of tracked channels, derived from all directory polls in one batch.

Every valid poll upserts the channels it lists. Every 19th is a sweep, which also evicts unlisted
channels and so resets the roster to its own listing. The roster after any poll is therefore the
union of the listings so far in its *cycle*, which starts at the last sweep. Cycles are independent,
so no window partition holds more than one cycle of one channel.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from chatgauge.functions.time import floor_div
from chatgauge.operators.directory import ATTRIBUTES, ENTRY_ORDER, Directory
from chatgauge.operators.keyed import latest
from chatgauge.operators.ordered import with_adjacent_timestamps

SWEEP_EVERY = 19


def cycle_of(poll_number: Column, sweep_every: int) -> Column:
    """Return a poll's cycle: the number of sweeps up to and including it."""
    if sweep_every < 1:
        raise ValueError(
            f"the sweep period must be at least one poll, not {sweep_every}"
        )
    return floor_div(poll_number, sweep_every)


def _is_sweep(sweep_every: int) -> Column:
    return F.col("poll_number") % sweep_every == 0


def _get_valid_polls(polls: DataFrame) -> DataFrame:
    return polls.where("is_valid").select("poll_ts", "poll_number")


def _cycle_window() -> WindowSpec:
    return Window.partitionBy("channel", "cycle").orderBy("poll_number")


def mark_sweeps(polls: DataFrame, sweep_every: int = SWEEP_EVERY) -> DataFrame:
    """Return each poll's validation result, with a poll number and sweep flag for valid polls."""
    is_valid = F.col("is_valid")
    return polls.drop("next_ts").withColumns(
        {
            "poll_number": F.when(is_valid, F.col("poll_number")),
            "is_sweep": is_valid & _is_sweep(sweep_every),
        }
    )


def sightings_by_cycle(entries: DataFrame, sweep_every: int = SWEEP_EVERY) -> DataFrame:
    """Deduplicate to the last entry per channel and poll, and add its `cycle`.

    Later steps within a channel's cycle reuse the partitioning from this single shuffle.
    """
    with_cycle = entries.withColumn(
        "cycle", cycle_of(F.col("poll_number"), sweep_every)
    )
    keys = ["channel", "cycle", "poll_number"]
    latest_entries = latest(
        with_cycle.repartition("channel", "cycle"), keys, ENTRY_ORDER
    )
    return latest_entries.select(*keys, "poll_ts", *ATTRIBUTES)


def sightings_for_write(
    entries: DataFrame, sweep_every: int = SWEEP_EVERY
) -> DataFrame:
    """Return the rows of `sightings_by_cycle`, distributed for a write partitioned by `cycle`.

    Deduplication and the writer share one shuffle and one sort. Cycles longer than the default are
    split across multiple tasks.
    """
    poll_number = F.col("poll_number")
    partition_cols = {
        "cycle": cycle_of(poll_number, sweep_every),
        "lot": cycle_of(poll_number, SWEEP_EVERY),
    }
    partitioned = entries.withColumns(partition_cols).repartition(*partition_cols)
    latest_entries = latest(
        partitioned, [*partition_cols, "poll_number", "channel"], ENTRY_ORDER
    )
    return latest_entries.select(
        "channel", "poll_number", "poll_ts", *ATTRIBUTES, "cycle"
    )


def build_roster_versions(
    directory: Directory, sweep_every: int = SWEEP_EVERY
) -> DataFrame:
    """Build one version row per sighting, valid until the channel is listed again or evicted."""
    cycle = cycle_of(F.col("poll_number"), sweep_every)
    cycle_ends = (
        _get_valid_polls(directory.polls)
        .where(_is_sweep(sweep_every))
        .select((cycle - 1).alias("cycle"), F.col("poll_ts").alias("swept_at"))
    )
    return (
        sightings_by_cycle(directory.entries, sweep_every)
        .withColumn("seen_again", F.lead("poll_ts").over(_cycle_window()))
        .join(cycle_ends, "cycle", "left")
        .select(
            "channel",
            F.col("poll_ts").alias("valid_from"),
            F.coalesce("seen_again", "swept_at").alias("valid_to"),
            *ATTRIBUTES,
        )
    )


def _valid_until_poll(sweep_every: int) -> Column:
    """Return the number of the next poll that lists or evicts a sighting's channel."""
    next_sweep = (F.col("cycle") + 1) * sweep_every
    return F.coalesce(F.lead("poll_number").over(_cycle_window()), next_sweep)


def _explode_by_poll(
    sightings: DataFrame, sweep_every: int, **cycle_cols: Column
) -> DataFrame:
    """Add `cycle_cols`, then explode each sighting into one row per poll for which it is valid."""
    intervals = sightings.withColumns(
        {"until": _valid_until_poll(sweep_every), **cycle_cols}
    )
    return intervals.withColumn(
        "poll_number", F.explode(F.sequence("poll_number", F.col("until") - 1))
    )


def build_roster_snapshots(
    sightings: DataFrame, sweep_every: int = SWEEP_EVERY
) -> DataFrame:
    """Expand `sightings_by_cycle` into a roster per `poll_number`; `poll_ts` is the last-seen time."""
    snapshots = _explode_by_poll(sightings, sweep_every)
    return snapshots.select("channel", "poll_number", *ATTRIBUTES, "poll_ts")


def best_positions(entries: DataFrame, sweep_every: int = SWEEP_EVERY) -> DataFrame:
    """Return each roster channel's `best_position` since the last sweep, for every `poll_number`.

    A roster limited to the first n positions includes the channel if `best_position` < n.
    """
    cycle = cycle_of(F.col("poll_number"), sweep_every).alias("cycle")
    position = F.min("list_position").alias("position")
    poll_positions = entries.groupBy("channel", cycle, "poll_number").agg(position)
    best_position = F.min("position").over(_cycle_window())
    snapshots = _explode_by_poll(
        poll_positions, sweep_every, best_position=best_position
    )
    return snapshots.select("channel", "poll_number", "best_position")


def get_cycle_memberships(
    entries: DataFrame, sweep_every: int = SWEEP_EVERY
) -> DataFrame:
    """Return the number of the first poll listing each channel in each `cycle`, as `since`."""
    cycle = cycle_of(F.col("poll_number"), sweep_every).alias("cycle")
    return entries.groupBy("channel", cycle).agg(F.min("poll_number").alias("since"))


def _with_cycles(df: DataFrame, sweep_every: int) -> DataFrame:
    """Add `cycle`. A sweep closes one cycle and opens the next, so its rows appear in both."""
    poll_number = F.col("poll_number")
    cycles = F.sequence(
        cycle_of(poll_number - 1, sweep_every), cycle_of(poll_number, sweep_every)
    )
    return df.withColumn("cycle", F.explode(cycles))


def _is_addition(first_poll: Column, sweep_every: int) -> Column:
    """Check whether a channel's first poll in a cycle adds it, i.e. is after the opening sweep."""
    return first_poll > F.col("cycle") * sweep_every


def _detect_changes(sightings: DataFrame, sweep_every: int) -> DataFrame:
    """Compare each sighting with the roster before its poll.

    `arrives` marks rows compared with the previous roster, and `is_new` marks those missing from it.
    `stays` marks rows that remain on the roster until the poll number in `until`.
    """
    poll_number = F.col("poll_number")
    is_incoming = _is_addition(poll_number, sweep_every)
    return _with_cycles(sightings, sweep_every).withColumns(
        {
            "arrives": is_incoming,
            "is_new": is_incoming & F.lag(poll_number).over(_cycle_window()).isNull(),
            "stays": F.col("cycle") == cycle_of(poll_number, sweep_every),
            "until": _valid_until_poll(sweep_every),
            "is_renewed": F.lead(poll_number).over(_cycle_window()).isNotNull(),
        }
    )


def _last_missed_poll() -> Column:
    return F.col("until") - F.col("is_renewed").cast("int")


def find_additions(directory: Directory, sweep_every: int = SWEEP_EVERY) -> DataFrame:
    """Find the channels each poll adds to the roster, flagging former members as `rejoined`."""
    first_entry = F.min(F.struct("poll_number", *ENTRY_ORDER, "poll_ts", "viewers"))
    additions = (
        _with_cycles(directory.entries, sweep_every)
        .groupBy("channel", "cycle")
        .agg(first_entry.alias("first"))
        .where(_is_addition(F.col("first.poll_number"), sweep_every))
        .select("first.poll_ts", "channel", "first.list_position", "first.viewers")
    )
    return with_adjacent_timestamps(additions, ["channel"], "poll_ts").select(
        *additions.columns, F.col("previous_ts").isNotNull().alias("rejoined")
    )


def find_absences(directory: Directory, sweep_every: int = SWEEP_EVERY) -> DataFrame:
    """Find the roster channels missing from each poll, flagged as `evicted` if it is a sweep."""
    poll_number = F.col("poll_number")
    absences = (
        _detect_changes(directory.sightings, sweep_every)
        .where(F.col("stays") & (_last_missed_poll() > poll_number))
        .select(
            "channel",
            F.col("poll_ts").alias("last_seen"),
            F.explode(F.sequence(poll_number + 1, _last_missed_poll())).alias(
                "poll_number"
            ),
        )
    )
    return absences.join(_get_valid_polls(directory.polls), "poll_number").select(
        "poll_ts", "channel", "last_seen", _is_sweep(sweep_every).alias("evicted")
    )


def compute_churn(directory: Directory, sweep_every: int = SWEEP_EVERY) -> DataFrame:
    """Compute the listed, added, absent and evicted counts and roster size for each valid poll."""
    poll_number = F.col("poll_number")
    counted_at = F.col("counted_at")
    last_counted_poll = F.when(F.col("stays"), _last_missed_poll()).otherwise(
        poll_number
    )
    counts = (
        _detect_changes(directory.sightings, sweep_every)
        .withColumn("counted_at", F.explode(F.sequence(poll_number, last_counted_poll)))
        .groupBy("counted_at")
        .agg(
            F.count_if((counted_at == poll_number) & F.col("arrives")).alias("listed"),
            F.count_if((counted_at == poll_number) & F.col("is_new")).alias("added"),
            F.count_if(counted_at > poll_number).alias("absent"),
        )
    )
    evicted = F.when(_is_sweep(sweep_every), F.col("absent")).otherwise(0)
    return (
        _get_valid_polls(directory.polls)
        .join(counts, poll_number == counted_at, "left")
        .drop("counted_at")
        .fillna(0, ["listed", "added", "absent"])
        .withColumns(
            {
                "evicted": evicted,
                "roster_size": F.col("listed") + F.col("absent") - evicted,
            }
        )
    )


def advance(
    roster: DataFrame,
    entries: DataFrame,
    from_poll: int,
    to_poll: int,
    sweep_every: int = SWEEP_EVERY,
) -> DataFrame:
    """Incrementally update the roster from its state after valid poll `from_poll` to `to_poll`.

    Listed channels are upserted and those missing from a sweep are evicted. Each row has the
    channel's attributes, `joined_at` (when it was most recently added) and `last_seen`.
    """
    poll_number = F.col("poll_number")
    existing = roster.withColumnRenamed("last_seen", "poll_ts").withColumn(
        "poll_number", F.lit(from_poll).cast("long")
    )
    updates = entries.where(poll_number.between(from_poll + 1, to_poll))
    latest_entry = F.max(F.struct(poll_number, *ENTRY_ORDER, "poll_ts", *ATTRIBUTES))
    added_at = F.when(_is_addition(F.min(poll_number), sweep_every), F.min("poll_ts"))
    return (
        _with_cycles(
            existing.unionByName(updates, allowMissingColumns=True), sweep_every
        )
        .groupBy("channel", "cycle")
        .agg(
            latest_entry.alias("newest"),
            F.coalesce(F.max("joined_at"), added_at).alias("joined_at"),
        )
        .groupBy("channel")
        .agg(F.max("newest").alias("newest"), F.max("joined_at").alias("joined_at"))
        .where(F.col("newest.poll_number") >= to_poll - to_poll % sweep_every)
        .select(
            "channel",
            *(f"newest.{name}" for name in ATTRIBUTES),
            "joined_at",
            F.col("newest.poll_ts").alias("last_seen"),
        )
    )


def get_latest_entries(entries: DataFrame) -> DataFrame:
    """Return the last entry from each channel's most recent poll, as a roster row."""
    latest_entries = latest(entries, ["channel"], ["poll_ts", "list_position"])
    return latest_entries.select(
        "channel", *ATTRIBUTES, F.col("poll_ts").alias("last_seen")
    )
