"""Queries on the landed feed."""
