"""Built-in queries over a directory of Parquet tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. The input directory is never modified:
queries that run a job write its output to a new directory under ``spark.checkpoint.dir``.

Each module has a matching ``*_sql`` module with equivalent queries in plain DuckDB SQL.
"""
