"""Structured Streaming: topics, routing, windows and sessions, with idempotent sinks."""
