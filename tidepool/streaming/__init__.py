"""Structured Streaming forms of the feed and order jobs, checkpointed so restarts resume."""
