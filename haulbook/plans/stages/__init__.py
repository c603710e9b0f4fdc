"""Standalone queries for each stage of the report and audit pipelines.

Use these to inspect intermediate results when debugging an unexpected row. They run the same
operators as the jobs, over the full tables.
"""
