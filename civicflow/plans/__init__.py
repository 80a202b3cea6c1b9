"""Runnable queries: functions of ``(spark, folder)`` returning a DataFrame.

``folder`` holds the input tables as ``<name>.parquet``. Queries that write
tables put them in a fresh run folder below the session's shared
``spark.checkpoint.dir``. Modules keep each query's reference SQL (DuckDB
dialect, over views named like the tables) next to the query's code.
"""
