"""Operators that prepare text for language-model training.

Each module holds one operator with its own interface (DataFrame in, DataFrame
out) and, at its end, the query that runs it over a folder of tables.
"""
