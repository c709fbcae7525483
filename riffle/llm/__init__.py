"""Operators and jobs that prepare text corpora for training language models.

Every operator takes and returns DataFrames. Nothing else in the library
imports this package.
"""
