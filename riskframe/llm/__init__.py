"""Corpus preparation for language model training: filtering, deduplication, redaction, tokenization and search.

A corpus is a DataFrame with an integer ``doc_id`` column and a ``text`` column. Other columns are passed through.
"""
