"""Operators that prepare text corpora for training language models.

Every module holds one operator with a general interface over DataFrames and
a thin query that applies it to the `documents`, `embeddings` or `pages` table
of a folder.  Nothing else in the library imports this package.
"""
