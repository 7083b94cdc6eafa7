"""Spark ML models trained on chat and audience data."""
