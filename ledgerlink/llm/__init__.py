"""Preparation of text for training language models: filters, de-duplication,
extraction, tokenization and mixing of large document tables.

Each module holds one operator on DataFrames; ``queries`` applies them to the
tables ``documents``, ``embeddings``, ``pages`` and ``labels`` of a folder.
"""
