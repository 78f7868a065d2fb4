"""Operators that turn raw documents and web pages into training data for language models.

A document table has the columns ``doc_id`` and ``text``. Every operator accepts nulls in any
column, duplicate rows, text of any length, empty tables and extra columns with any name. Reports
return one row per input row. Filters return the input columns unchanged.
"""
