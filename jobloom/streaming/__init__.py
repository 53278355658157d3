"""Structured Streaming jobs that keep hits, listings, the store and the board current."""
