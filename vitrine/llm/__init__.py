"""Operators that prepare text corpora for language-model training.

Each module is one operator over DataFrames: a general function, and a query
that applies it to the tables of a folder.  Nothing outside imports this package.
"""
