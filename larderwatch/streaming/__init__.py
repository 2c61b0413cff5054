"""Streaming jobs that update stored tables as files land, with exactly-once semantics and no cutoff for late data."""
