"""Data quality audits: rows discarded at ingestion, data dropped or distorted in staging, and mart reconciliation."""
