"""Structured Streaming versions of the streak, overlap and daily-patch jobs."""
