"""Batch jobs and analyses.

An analysis is a function of ``(spark, source)`` that returns a DataFrame; ``source`` is a folder
of Parquet tables or a :class:`haulbook.sources.tables.Tables`. Each ``*_sql`` module holds DuckDB
SQL reference queries for the corresponding module, which the tests use to verify its results.
"""
