"""Operators that turn raw documents and web pages into training data for language models.

A document table has an integer ``doc_id`` column and a ``text`` column. Operators that add columns
overwrite existing columns of the same name and preserve all others. Rows with the same id and text
are treated as one document and get the same result.
"""

from tablewright.session import register_pickle_by_value_module

register_pickle_by_value_module(__name__)
