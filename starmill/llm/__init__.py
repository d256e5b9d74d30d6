"""Operators that prepare a text corpus for training language models. See this package's README.md.

Nothing else in the library depends on this package.
"""
