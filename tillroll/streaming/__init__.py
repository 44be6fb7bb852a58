"""Structured Streaming versions of the batch loads, for feeds that need lower latency."""
