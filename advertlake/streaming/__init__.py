"""Structured Streaming forms of the incremental master loads."""
