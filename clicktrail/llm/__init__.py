"""Operators that prepare text corpora for training language models.

Each module holds one operator: a function from DataFrames to a DataFrame.
`queries` applies them to the `documents` table of a data folder.
"""
