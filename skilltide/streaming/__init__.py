"""Structured Streaming jobs. Results do not depend on arrival order, batching or restarts."""
