"""Structured Streaming jobs: revisions and readings arriving as streams, kept as versioned tables."""
