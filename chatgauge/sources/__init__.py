"""Data sources: captured tables, log files, message topics and replays."""
