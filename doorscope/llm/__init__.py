"""Preparation of text corpora for language-model training.

Each module holds one operator on a table of documents (``doc_id``, ``text``,
``lang``, ``source``) or of embedding vectors, written as Spark jobs, and the
named query that applies it to a folder of tables with production settings.
"""
