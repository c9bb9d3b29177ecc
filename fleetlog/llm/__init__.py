"""Preparation of text corpora for language-model training.

Each module holds one operator with a general interface and, at its end, a
query over the tables ``documents``, ``labels``, ``pages`` or ``embeddings``.
Nothing else in the library imports this package.
"""
