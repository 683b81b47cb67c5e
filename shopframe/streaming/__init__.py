"""Structured Streaming forms of the log replays."""
