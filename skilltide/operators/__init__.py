"""DataFrame-to-DataFrame transformations that take no storage paths and modify no stored tables."""
