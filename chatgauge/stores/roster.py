"""The roster tables: currently followed channels and their version history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatgauge.operators.keyed import overlay
from chatgauge.operators.roster import get_latest_entries
from chatgauge.schemas import ROSTER_SCHEMA
from chatgauge.stores.layout import SnapshotTable

_ROSTER_VERSIONS_SCHEMA = "channel STRING, valid_from TIMESTAMP, valid_to TIMESTAMP, viewers INT, game STRING, delay INT"


def open_roster_versions_table(spark: SparkSession, path: str) -> SnapshotTable:
    """Open the SCD Type 2 table of followed channels, with a validity interval for each version."""
    return SnapshotTable(spark, path, _ROSTER_VERSIONS_SCHEMA)


class RosterTable:
    """One row per channel with its most recently listed values. Rows are never evicted."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._rows = SnapshotTable(
            spark, path, f"{ROSTER_SCHEMA}, last_seen TIMESTAMP, outcome STRING"
        )

    def read(self) -> DataFrame:
        """Read the current roster. `last_seen` is null for channels not seen in any poll."""
        return self._rows.read().drop("outcome")

    def start_from(self, seed_df: DataFrame) -> None:
        """Seed a new table from a saved roster. An already initialized table is unchanged."""
        self._rows.write(
            seed_df.withColumn("last_seen", F.lit(None).cast("timestamp")), version=0
        )

    def upsert(self, entries_df: DataFrame) -> DataFrame:
        """Upsert the latest entry for each channel, unless the stored row is from a later poll.

        Returns the updated table with each row's upsert `outcome`.
        """
        updates_df = get_latest_entries(entries_df)
        return self._rows.write(
            overlay(self.read(), updates_df, ["channel"], age="last_seen")
        )
