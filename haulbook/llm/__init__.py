"""Operators that turn raw text, web pages and embeddings into training data.

Operators take DataFrames and input column names. Row-level operators add their result columns to
the input, overwriting existing columns with the same names. Cross-row operators return the id and
their result columns, and ignore all other columns. Both produce one output row per input row,
including duplicates. ``queries`` applies each operator to its table.
"""
