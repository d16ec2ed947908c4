"""Queries on the stored postings."""
