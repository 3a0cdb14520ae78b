"""Operators that prepare text corpora for training language models.

Each module holds one operator with its own interface over DataFrames;
``jobs`` connects them to a folder of tables.
"""
