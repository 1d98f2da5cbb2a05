"""Readers and writers: parquet tables, JSON and XML documents, JDBC, delimited files."""
