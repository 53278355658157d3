"""Readers and writers: input tables, staged CSV datasets, the store, the board."""
