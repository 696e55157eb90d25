"""Readers and writers: Parquet tables with fixed schemas, the warehouse store, JDBC."""
