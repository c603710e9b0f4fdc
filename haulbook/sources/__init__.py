"""Readers and writers for Parquet, JDBC, workbook directories and persisted result tables."""
