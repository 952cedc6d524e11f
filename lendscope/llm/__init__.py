"""Operators that prepare text corpora for training language models.

Every operator takes DataFrames and returns a DataFrame; ``jobs`` applies them to
the ``documents``, ``labels``, ``benchmark``, ``embeddings`` and ``pages`` tables.
"""
