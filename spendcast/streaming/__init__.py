"""Structured Streaming queries, each restartable from its own checkpoint."""
