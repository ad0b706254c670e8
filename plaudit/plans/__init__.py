"""Predefined reports and backfills over an archive directory.

Every public function in the plan modules takes ``(spark, archive)`` and returns a DataFrame.
Plans that run a job give it a new directory under ``spark.checkpoint.dir`` and return the job's
stored output. Each ``*_sql`` module defines the equivalent DuckDB queries, which the tests use.
"""
