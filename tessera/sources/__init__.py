"""Readers and writers: Parquet tables, CSV, workbooks, the warehouse, JDBC."""
