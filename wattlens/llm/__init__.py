"""Operators that turn a corpus of documents into training data.

Every operator takes a DataFrame of documents (``doc_id``, ``text``; further columns are ignored unless an
operator says otherwise) and returns a DataFrame. Whole texts are read, never prefixes.
"""
