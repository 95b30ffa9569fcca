"""Structured Streaming jobs over an arriving file catalog."""
