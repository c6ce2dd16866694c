"""Named queries over a directory of exported tables. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries that write data use a new scratch directory on shared storage and read their result back from it.
Each ``*_SQL`` constant is a DuckDB reference implementation of the query below it, written for clarity
rather than scale. The tests compare each query's output with its reference.
"""
