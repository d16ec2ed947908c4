"""Queries on the daily skill counts."""
