"""Structured Streaming jobs that keep the current export and its totals up to date."""
