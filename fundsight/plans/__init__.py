"""The daily batch pipeline: ingest shards, load the raw table, stage it, build the marts and run quality checks."""
