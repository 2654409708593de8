"""Readers and writers: source tables, message topics, CSV, JDBC and Parquet."""
