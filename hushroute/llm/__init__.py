"""Operators that turn a table of documents into training data for language models.

Each takes a DataFrame with an integer ``doc_id`` and a string ``text``. Nothing else in the
library depends on this package.
"""
