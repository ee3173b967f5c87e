"""Structured Streaming jobs that keep curated tables current as form responses arrive."""
