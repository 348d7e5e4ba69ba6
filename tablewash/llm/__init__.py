"""Operators that turn raw documents, pages and vectors into training data.

Each module holds one operator with a general interface; ``jobs`` applies
them to the tables of a data folder.  Nothing outside this package uses it.
"""
