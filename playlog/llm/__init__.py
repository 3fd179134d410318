"""Operators that turn raw text into training data for language models.

Documents are rows with an integer ``doc_id`` and a ``text`` column. Every operator takes DataFrames
and returns a DataFrame, and ``queries`` applies them to a folder of tables. Nothing else in playlog
depends on this package.
"""
