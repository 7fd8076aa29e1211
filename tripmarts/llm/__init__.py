"""Operators that prepare text and vectors for language-model training.

Each module holds one operator on DataFrames; ``queries`` applies every
operator to the tables of an input folder.
"""
