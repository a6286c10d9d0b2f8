"""Preparing text corpora for language-model training.

Each module holds one operator over a table of documents or web pages. The
queries that apply them to a folder of tables are in ``corpus_queries``.
"""
