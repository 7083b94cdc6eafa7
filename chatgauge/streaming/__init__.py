"""Structured Streaming jobs. On restart, each resumes from the state saved in its directory."""
