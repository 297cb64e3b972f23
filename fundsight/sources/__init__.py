"""Data sources and storage: shards, the raw table, the warehouse and change logs."""
