"""Live-chat analytics on Spark: channel rosters, windowed chat statistics and leaderboards."""

__version__ = "0.1.0"
