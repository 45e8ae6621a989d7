"""Operators that prepare a text corpus for language-model training.

Each operator takes and returns DataFrames, and `queries` runs them against a data directory. The
rest of the library does not depend on this package.
"""
