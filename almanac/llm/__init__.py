"""Operators that prepare text corpora for training language models.

Every operator takes and returns DataFrames. Python runs only inside tasks, on
Arrow batches, and needs this package on the executors (installed there, or
passed with `--py-files`).
"""
