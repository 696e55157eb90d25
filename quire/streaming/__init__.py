"""Continuous jobs (Structured Streaming)."""
