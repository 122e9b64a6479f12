"""Operators that prepare a text corpus for training language models.

A corpus is a DataFrame with ``doc_id`` and ``text`` columns. Unless documented otherwise, an operator preserves the
input rows and columns and adds its output columns, replacing any with the same name. Ids and texts may be null or
duplicated, and inputs may be empty. See ``README.md`` in this package for usage examples.
"""
