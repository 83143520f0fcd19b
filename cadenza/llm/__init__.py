"""Operators that prepare text corpora for training language models.

Each module holds one operator with its own general interface, and one query that applies it to
a whole table of a folder of Parquet datasets (``<folder>/<table>.parquet``).
"""
