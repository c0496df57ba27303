"""Structured Streaming helpers: file sources, event-time windows and idempotent sinks."""
