"""Operators that prepare text corpora for language-model training, one module each.

Every operator takes a DataFrame with at least ``doc_id`` and ``text`` and reads whole texts over the
whole table. Columns it does not need are ignored, so extra columns cannot clash with its own.
"""
