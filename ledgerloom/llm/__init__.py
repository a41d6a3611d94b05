"""Operators that prepare text, web pages, embeddings and conversations as training data.

Nothing else in the library imports this package. ``queries`` applies each operator to the tables
in a data directory; the other modules take and return DataFrames.
"""
