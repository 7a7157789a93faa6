"""Named queries over a snapshot: each is a function of ``(spark, data_dir)`` that returns a DataFrame.

Snapshots are read-only. Queries that run a job use a new sandbox warehouse under ``spark.checkpoint.dir``.
The ``*_sql`` modules provide equivalent DuckDB SQL as a reference for the tests.
"""
