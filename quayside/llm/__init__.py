"""Operators that turn a corpus of documents into training data for language models.

Documents are rows with an integer ``doc_id`` and a ``text`` column. All operators read the full
text and treat null as an empty string. Nothing else in the library imports this package.
"""
