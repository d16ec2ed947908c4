"""Queries that run the streaming jobs over all available input."""
