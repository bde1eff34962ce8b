"""Operators that prepare a text corpus and its embeddings for training language models.

Documents are rows with an integer ``doc_id`` and a ``text``; vectors are rows with an integer
``vec_id`` and an ``embedding``. Operators that add columns overwrite existing columns of the same
name and pass all others through. Nothing else in the library depends on this subpackage.
"""
