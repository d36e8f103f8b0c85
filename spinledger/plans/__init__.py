"""Runnable batch jobs.

Each job takes ``(spark, data_dir)``, reads the input tables in that directory and returns a
DataFrame. Jobs that persist their output also take ``warehouse_dir``, which defaults to a new
directory under ``spark.checkpoint.dir``. The ``sql`` directory contains DuckDB queries that compute
the same results by different methods, and the tests compare the two.
"""
