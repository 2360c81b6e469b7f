"""Preparing text corpora for language-model training.

Each module holds one operator over a table of documents (``doc_id``, ``text``,
``lang``, ``source``) or pages, and the query that applies it to a folder of
``<table>.parquet`` datasets.  Nothing outside this package depends on it.
"""
