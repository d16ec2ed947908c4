"""Queries on API keys, requests and the usage log."""
