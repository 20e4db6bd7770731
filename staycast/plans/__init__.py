"""Batch jobs. Each takes a SparkSession and a data directory and returns a DataFrame.

Jobs that write output also take ``out_dir``. If it is omitted, they write to scratch space that lasts
for the lifetime of the Spark application. The ``*_sql`` modules define equivalent queries in DuckDB SQL.
"""
