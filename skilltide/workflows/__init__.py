"""Idempotent batch jobs that update the store or publish files."""
