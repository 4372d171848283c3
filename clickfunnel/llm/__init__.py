"""Operators that prepare text corpora for training language models.

Each module holds one operator over a table of documents, embeddings or web
pages, and the query that applies it to a whole table. Nothing else in the
library imports this package.
"""
