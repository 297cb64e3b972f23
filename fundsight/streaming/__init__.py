"""Structured Streaming jobs over folders of shards and crawls. Each resumes from its checkpoint on restart."""
