"""Batch jobs that read inputs and write tables or exports. All are safe to rerun."""
