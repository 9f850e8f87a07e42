"""Prepare text and embeddings as training data for language models.

Text operators take *documents*, a DataFrame with ``doc_id`` (bigint) and ``text``; vector
operators take one with ``vec_id`` (bigint) and ``embedding``. Each operator reads only the columns
it requires, so extra columns are ignored regardless of their names. Empty input produces an empty
result. Nothing else in the library depends on this package.
"""
