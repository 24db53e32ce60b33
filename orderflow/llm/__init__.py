"""Operators that turn raw web text into a training corpus.

Each module holds one operator with its own general interface; ``jobs`` applies
them to the tables of a folder.  Nothing else in the library imports this package.
"""
