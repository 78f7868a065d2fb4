"""Batch analytics.

Each analysis is a function that takes DataFrames and returns a DataFrame. Its ``run_`` wrapper
loads the inputs from a directory of tables. The corresponding ``_sql`` module provides an
equivalent DuckDB query as a reference for tests.
"""
