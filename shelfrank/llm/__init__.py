"""Operators that prepare text corpora for language-model training.

Every operator is a function from DataFrames to DataFrames. Text is scored inside
Arrow batches on the executors; only bounded samples and fixed-size models reach the
driver.
"""
