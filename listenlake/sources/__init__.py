"""Readers: stored tables, raw NDJSON lines, and the staged nested events."""
