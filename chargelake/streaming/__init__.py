"""Structured Streaming versions of the landing and session jobs."""
