"""Readers and writers: Parquet tables, delimited text, JSON, plain text, LIBSVM and JDBC."""
