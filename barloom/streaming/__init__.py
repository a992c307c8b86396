"""Structured Streaming jobs over directories of incoming Parquet files.

Each run processes the available data and stops. The next run or restart resumes from the checkpoint.
"""
