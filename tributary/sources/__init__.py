"""Readers: Parquet tables, topics as record frames, landed files and JDBC tables."""
