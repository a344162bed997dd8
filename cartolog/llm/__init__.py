"""Operators for preparing text corpora: clean, deduplicate, format, pack and search.

Each module holds one operator on DataFrames; ``jobs`` binds them to the input
tables of a folder.
"""
