"""Predefined queries over a data directory containing one ``<table>.parquet`` per input table.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. The data directory is read-only:
queries write any output to a new directory under ``spark.checkpoint.dir``.

Queries that can be expressed in SQL have a ``*_SQL`` constant next to them with a straightforward
reference implementation in DuckDB SQL. The tests compare each query against its reference SQL.
"""
