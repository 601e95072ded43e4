"""Structured Streaming jobs that land topics and incrementally update live tables."""
