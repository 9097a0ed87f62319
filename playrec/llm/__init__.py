"""Operators that prepare text corpora and vector collections for training models.

Each module holds one operator over DataFrames; ``jobs`` applies them to the tables of a
data folder.
"""
