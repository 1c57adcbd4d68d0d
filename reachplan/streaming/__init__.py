"""Incremental upkeep of the summary tables: keyed merges of arriving batches
and Structured Streaming jobs that apply them as rows arrive."""
