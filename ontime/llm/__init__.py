"""Operators that prepare text corpora for language-model training.

Each module holds one operator: a function of DataFrames that keeps its
columns' names as parameters. ``jobs`` applies the operators to whole tables.
"""
