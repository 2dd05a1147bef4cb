"""Preparation of large text corpora for language-model training, as Spark jobs.

Each module holds one operator: a function over DataFrames with its own general
interface. ``jobs`` applies the operators to the tables of a data folder.
"""
