"""Declared schemas, batch and stream readers, and the Parquet store."""
