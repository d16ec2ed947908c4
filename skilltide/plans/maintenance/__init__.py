"""Dry runs of the bulk load and retention jobs."""
