"""Queries that train a model and apply it."""
