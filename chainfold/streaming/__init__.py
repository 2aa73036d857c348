"""Structured Streaming: follow the log feed and keep the index and its aggregates current."""
