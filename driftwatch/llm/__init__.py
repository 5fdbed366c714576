"""Operators that turn a text corpus into training data for language models.

A corpus is a DataFrame with an integer ``doc_id`` column and a ``text`` column. Words are delimited
by ASCII whitespace. Nothing else in the library depends on this package.
"""
