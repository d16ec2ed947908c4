"""Skill-demand analytics for job postings, and metering for the API that serves them."""

__version__ = "0.1.0"
