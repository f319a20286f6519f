"""Operators for preparing text corpora at scale: quality scoring, search, packing, extraction.

Each module holds one operator with a general interface; ``queries`` applies the operators to the
corpus tables (``documents``, ``labels``, ``embeddings``, ``pages``) with production parameters.
Nothing else in the library imports this subpackage.
"""
