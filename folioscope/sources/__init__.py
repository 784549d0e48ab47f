"""Readers and writers at the edges: Parquet tables, worksheet exports, layers, JDBC."""
