"""Prepare a text corpus for training a language model: extract, filter, deduplicate, score, mix and pack.

Operators take and return DataFrames and read only the specified columns, so other columns
may have any name. ``jobs`` applies each operator to the tables in a directory. Nothing else in the library
depends on this package.
"""
