"""Operators that turn a corpus of raw documents into training data for language models.

:mod:`gapfold.llm.jobs` runs each of them on a directory of tables. Nothing else in the library imports this package.
"""
