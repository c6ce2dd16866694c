"""Operators that turn a corpus of documents into training data for language models.

A corpus is a DataFrame with ``doc_id`` (bigint) and ``text``. Nothing else in typetrail imports this package.
"""
