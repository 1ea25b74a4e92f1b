"""Structured Streaming forms of landing, change fan-out, loading and upserts."""
