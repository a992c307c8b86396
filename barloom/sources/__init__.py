"""Readers and writers for tables and file directories on any Spark-supported file system."""
