"""Alternatives to the daily full refresh: incremental merges and history tracking."""
