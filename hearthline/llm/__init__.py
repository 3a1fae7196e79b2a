"""Operators that prepare text, pages and vectors for training language models.

Each module holds one operator as functions from DataFrames to DataFrames;
``queries`` applies them to a folder of tables. Nothing outside this
subpackage imports it.
"""
