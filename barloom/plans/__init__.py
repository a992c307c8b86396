"""Batch jobs. Each takes a SparkSession and paths, writes its tables and returns them read back."""
