"""Corpus preparation for language model training: filtering, deduplication, scoring, tokenisation and packing.

Unless stated otherwise, ``documents`` is a DataFrame with a unique integer ``doc_id`` and a ``text`` column. Null
text is treated as empty. Operators that add columns overwrite existing columns of the same name and preserve the
rest. Operators that work across documents ignore rows with a null ``doc_id``.
"""
