"""Operators that prepare text corpora for training language models.

Nothing else in the library depends on this package. Unlike the rest of the library, most of these
operators run Python on executors, which therefore need the ``llm`` extra installed.
"""
