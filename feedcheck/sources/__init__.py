"""Readers and writers for Parquet directories, the store, feed files, databases and scratch space."""
