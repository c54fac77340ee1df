"""Operators for preparing language-model training data.

Each module holds one operator as a function of DataFrames and the table job
that applies it to a folder of Parquet tables. Nothing outside this package
imports it.
"""
